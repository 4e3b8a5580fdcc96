"""Near copies by min-max hashing: one document of every group of texts that share most of their five-word shingles.

1. Each text becomes a set of shingle hashes. Equal sets are one text from here on.
2. Of every hash function both the smallest and the largest value over the set are kept, so 40 functions give 80 values that agree
   with a probability equal to the Jaccard similarity. Cut into 20 bands of four, a pair at 0.85 shares no band once in 2.5 million times.
3. Texts that share a band are compared on their full sets, first with one text of each bucket, then where that leaves a bucket in several components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.meetings import Meeting, components, stored
from tessera.sources.tables import read_table

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@lru_cache(maxsize=2)
def _factors(size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text in order, with A to Z in lower case; words lie between ASCII white space."""
    codes = np.frombuffer(data.lower(), dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_BLANK[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    codes = codes[inside[1:-1].view(bool)]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(firsts, lengths)
    factors = _factors(1 << max(8, int(lengths.max()).bit_length()))
    sums = np.add.reduceat((codes.astype(np.uint64) + np.uint64(1)) * factors[place], firsts)
    return (sums ^ (sums >> np.uint64(31))) * _MIX


def shingle_set(data: bytes | None, words_each: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``words_each`` words; a shorter text is one run, one without words has none."""
    words = word_hashes(data or b"")
    if not len(words):
        return words
    n = min(words_each, len(words))
    runs = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + words[i : len(words) - n + 1 + i]
    return np.unique((runs ^ (runs >> np.uint64(32))) * _MIX)


def min_max_values(hashes: np.ndarray, functions: int) -> np.ndarray:
    """The smallest, then the largest value of each hash function over a set."""
    short, factors = (hashes >> np.uint64(32)).astype(np.uint32), (_factors(functions) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    low, high = np.full(functions, np.iinfo(np.uint32).max, dtype=np.uint32), np.zeros(functions, dtype=np.uint32)
    for at in range(0, len(short), 4096):
        values = factors * short[at : at + 4096]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate((low, high))


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """A signed 64-bit key for each band. A band takes its smallest and its largest values from different hash functions."""
    half = len(values) // 2
    mixed = np.concatenate((values[:half], np.roll(values[half:], bands // 2))).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)
    for at in range(0, len(mixed), bands):
        keys = (keys ^ (keys >> np.uint64(31))) * _MIX + mixed[at : at + bands]
    return (keys ^ (keys >> np.uint64(30))).view(np.int64)


class _Sets(Meeting):
    """Texts with their sets of shingles and the values kept of them."""

    def __init__(self, members: list[tuple[int, int, int, bytes]], percent: int, words_each: int, functions: int):
        super().__init__(members)
        self.sets = [shingle_set(m[3], words_each) for m in members]
        self.sizes = np.array([len(s) for s in self.sets])
        self.values = np.stack([min_max_values(s, functions) for s in self.sets])
        self.percent = percent

    def candidates(self, i: int, rest: np.ndarray) -> np.ndarray:
        small, large = np.minimum(self.sizes[rest], self.sizes[i]), np.maximum(self.sizes[rest], self.sizes[i])
        rest = rest[100 * small >= self.percent * large]
        # A similar pair agrees in fewer than 0.65 times the expected number of values about once in 700 million times.
        agreed = (self.values[rest] == self.values[i]).sum(axis=1)
        return rest[100 * agreed >= 0.65 * self.percent * self.values.shape[1]]

    def similar(self, i: int, j: int) -> bool:
        a, b = sorted((self.sets[i], self.sets[j]), key=len)
        common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def near_copies(
    docs: DataFrame, percent: int = 85, words_each: int = 5, functions: int = 40, bands: int = 20, block_chars: int = 4_000_000
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text; other columns are not read).

    Two documents are linked when the intersection of their shingle sets is at least ``percent`` hundredths of the union. ``component_id`` is the
    smallest doc_id that links lead to, and ``kept`` marks the document that has it. Texts that are null or have no word have no
    shingles and no links. A row without a doc_id has no component, links nothing and is kept. Rows that share a doc_id count as one document with several texts.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
        for batch in batches:
            found = []
            for data in batch.column(2).to_pylist():
                hashes = shingle_set(data, words_each)
                if len(hashes):
                    found.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), band_keys(min_max_values(hashes, functions), bands)))
                else:
                    found.append((0, None, None))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column(0), batch.column(1), *columns], names=["doc_id", "print", "n_shingles", "shingles", "keys"])

    # A doc_id may have several texts, so a row is known by its id and a fingerprint of its text.
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).select(
        "doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("print"), F.col("text").cast("binary").alias("text")
    )
    sketches = stored(source.mapInArrow(sketch, "doc_id long, print long, n_shingles long, shingles binary, keys array<long>"), "copy-sketches")
    texts = sketches.where("doc_id is not null and shingles is not null").groupBy("shingles").agg(
        F.min(F.struct("doc_id", "print", "n_shingles", "keys")).alias("first")
    )
    texts = stored(texts.select("shingles", F.col("first.doc_id").alias("id"), "first.print", F.col("first.n_shingles").alias("size"), "first.keys"), "copy-texts")

    def meeting(members: list[tuple[int, int, int, bytes]]) -> Meeting:
        return _Sets(members, percent, words_each, functions)

    named_source = source.where("doc_id is not null").withColumnRenamed("doc_id", "id")
    _, ends = components(named_source, texts, meeting, max(1, block_chars // 6))
    named = texts.select("shingles", "id").join(ends, "id", "left").select("shingles", F.coalesce("root", "id").alias("component_id"))
    own = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("shingles")).alias("shingles"))
    component = F.coalesce("component_id", "doc_id")
    return own.join(named, "shingles", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document at 85 hundredths of common five-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents", "doc_id", "text"))
