"""Language identification by hyperdimensional profiles.

Every letter has a random vector of plus and minus ones, made from its code point. A three-letter sequence is the product
of its letters' vectors, each rotated by its place; a text is the sum of its sequences' vectors, and a language prototype the
sum of its training texts. The prototype with the largest cosine names the language. All characters that are not letters
count as one blank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import slices_by_size
from tessera.sources.tables import read_table

UNKNOWN = "und"
_BLANK = 32
_HASHES = 1 << 48


class LetterVectors:
    """Random vectors of letters, equal in every process."""

    def __init__(self, size: int):
        self.size = size
        self._known: dict[int, np.ndarray] = {}
        self._is_letter = np.zeros(0x110000, dtype=bool)
        self._is_letter[[i for i in range(0x110000) if chr(i).isalpha()]] = True

    def letter(self, code: int) -> np.ndarray:
        if code not in self._known:
            bits = np.random.Generator(np.random.PCG64(code)).integers(0, 2, self.size, dtype=np.int8)
            self._known[code] = 2 * bits - 1
        return self._known[code]

    def letters(self, text: str | None) -> np.ndarray:
        """Lower-case code points with one blank around and between words; empty without a letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype="<u4")
        codes = np.concatenate(([_BLANK], np.where(self._is_letter[codes], codes, _BLANK), [_BLANK])).astype(np.int64)
        kept = codes[np.concatenate(([True], (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)))]
        return kept if len(kept) > 2 else kept[:0]

    def texts(self, texts: list[str | None], block: int = 4096) -> np.ndarray:
        """One vector per text; zeros where a text has no letter."""
        codes = [self.letters(t) for t in texts]
        sums = np.zeros((len(texts), self.size), dtype=np.float32)
        owner = np.repeat(np.arange(len(texts)), [max(0, len(c) - 2) for c in codes])
        if not len(owner):
            return sums
        letters, alphabet = pd.factorize(np.concatenate(codes))
        starts = np.concatenate([np.arange(len(c) - 2) + at for c, at in zip(codes, np.cumsum([0] + [len(c) for c in codes])) if len(c)])
        a = len(alphabet)
        which, grams = pd.factorize((letters[starts] * a + letters[starts + 1]) * a + letters[starts + 2])
        vectors = np.stack([self.letter(int(c)) for c in alphabet])
        first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
        # Sequences are taken in blocks; 16-bit block numbers sort in linear time.
        blocks = (which // block).astype(np.uint16)
        order = np.argsort(blocks, kind="stable")
        bounds = np.concatenate(([0], np.cumsum(np.bincount(blocks))))
        for i, at in enumerate(range(0, len(grams), block)):
            some = grams[at : at + block]
            bound = (first[some // (a * a)] * second[some // a % a] * vectors[some % a]).astype(np.float32)
            own = order[bounds[i] : bounds[i + 1]]
            counts = np.bincount(owner[own] * len(some) + which[own] - at, minlength=len(texts) * len(some))
            sums += counts.reshape(len(texts), len(some)).astype(np.float32) @ bound
        return sums


_VECTORS: dict[int, LetterVectors] = {}


def letter_vectors(size: int) -> LetterVectors:
    if size not in _VECTORS:
        _VECTORS[size] = LetterVectors(size)
    return _VECTORS[size]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def language_prototypes(labelled: DataFrame, size: int = 512, max_documents: int = 5_000) -> dict[str, np.ndarray]:
    """A unit vector per language in ``lang``, learned from about ``max_documents`` of its documents at most.

    The documents are chosen by a hash of their text, and rarer languages keep all. Each counts alike, whatever its length. Rows without
    text or language are left out; without any row there are no prototypes.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    frequent = rows.groupBy("lang").count().where(F.col("count") > max_documents).collect()
    chosen = rows
    if frequent:
        limits = F.create_map(*[F.lit(v) for row in frequent for v in (row["lang"], max_documents * _HASHES // row["count"])])
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(_HASHES)) < F.coalesce(limits[F.col("lang")], F.lit(_HASHES)))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = letter_vectors(size), {}
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1).to_pylist()
            for part in slices_by_size(texts, 200_000):
                found = _unit(vectors.texts(texts[part]))
                for lang in set(langs[part]):
                    sums[lang] = sums.get(lang, 0) + found[langs[part] == lang].sum(axis=0, dtype=np.float64)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["lang", "sums"])

    places = chosen.mapInArrow(bundle, "lang string, sums array<double>").select("lang", F.posexplode("sums").alias("place", "value"))
    # One number per language and dimension reaches the driver.
    found: dict[str, np.ndarray] = {}
    for row in places.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(row.lang, np.zeros(size))[row.place] = row.value
    return {lang: _unit(v[None])[0] for lang, v in sorted(found.items())}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score: the closest language and its cosine, from 0 to 1.

    A null text, one without letters, or any text when there are no prototypes is ``und`` with score 0. Of equally
    close languages the first by name wins. Every row gets an answer; other columns are not read.
    """
    langs = list(prototypes)
    size = len(next(iter(prototypes.values()))) if langs else 0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, preds, scores = batch.column(1).to_pylist(), [], []
            for part in slices_by_size(texts, 200_000):
                some = texts[part]
                found = letter_vectors(size).texts(some) if langs else np.zeros((len(some), 1))
                cosines = _unit(found) @ np.stack(list(prototypes.values())).T if langs else found
                best = cosines.argmax(axis=1)
                preds += [langs[b] if v.any() else UNKNOWN for b, v in zip(best, found)]
                scores += [float(min(1, max(0, row[b]))) for b, row in zip(best, cosines)]
            yield pa.record_batch([batch.column(0), pa.array(preds, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by prototypes of the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    prototypes = language_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, prototypes).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
