"""Quality rules: how far a document's histograms lie from those of its language.

Two histograms describe a text: the classes of its characters (small and capital letters, digits, blanks,
punctuation, other signs) and the shares of its language's common words. A language's reference comes from all its
documents: the median share of each class, which a minority of junk does not move, and the summed counts of its
common words. A document is compared with each language by Jensen-Shannon distance, and the closest language
counts. Short texts have noisy histograms, so each comparison has a minimum length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import slices_by_size
from tessera.session import checkpointed
from tessera.sources.tables import read_table

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_PUNCTUATION = frozenset(".,;:!?'\"()-¿¡«»„“”’")
STEPS = 400  # steps of the square root of a class's share, from 0 to 1
CLASSES = ("small", "capital", "digit", "blank", "punctuation", "sign")
VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, class_distance double, word_distance double, kept boolean"
)


def repeated_words(words: list[str]) -> int:
    """Words in runs of three that the text has more than once, the first occurrence included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered, end = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word in them that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


_class_table: list[np.ndarray] = []


def _class_of(char: str) -> int:
    kind = unicodedata.category(char)
    if char.isspace():
        return 3
    if kind[0] in "LM":
        return 1 if kind in ("Lu", "Lt") else 0
    return 2 if kind[0] == "N" else 4 if char in _PUNCTUATION else 5


def class_counts(text: str) -> np.ndarray:
    """Characters of each class."""
    if not _class_table:
        _class_table.append(np.array([_class_of(chr(i)) for i in range(0x110000)], dtype=np.uint8))
    return np.bincount(_class_table[0][np.frombuffer(text.encode("utf-32-le"), dtype="<u4")], minlength=len(CLASSES))


def js_distances(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distances of histograms, row by row: 0 for equal shares, 1 for nothing in common."""
    p, q = one / one.sum(axis=-1, keepdims=True), many / many.sum(axis=-1, keepdims=True)
    m = np.maximum(p + q, 1e-300) / 2
    bits = p * np.log2(np.maximum(p, 1e-300) / m) + q * np.log2(np.maximum(q, 1e-300) / m)
    return np.sqrt(np.maximum(bits.sum(axis=-1) / 2, 0))


@dataclass(frozen=True)
class Reference:
    """One language: share of each character class, its common words, and their counts with all other words last."""

    classes: np.ndarray
    common: tuple[str, ...]
    words: np.ndarray


def language_references(
    docs: DataFrame, common_share: float = 0.004, min_documents: int = 20, min_words: int = 2_000
) -> list[Reference]:
    """Histograms of every language in ``lang``, over all documents that have one.

    Documents without a word say nothing about a language. Neither do a few odd documents, so a language needs ``min_documents`` with
    ``min_words`` words together; documents of rarer ones are compared with the languages that have a reference. Repeated rows count each time.

    A common word makes up at least ``common_share`` of a language's words. Candidates come from runs of about a million
    characters, where words under a tenth of that share are passed over, so nine tenths of the share are left of every common word.
    A second reading counts the candidates exactly. What reaches the driver depends on the number of languages only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((len(CLASSES), STEPS + 1), dtype=np.int64))
        words: dict[str, Counter] = defaultdict(Counter)
        totals: Counter = Counter()
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices_by_size(texts):
                some: dict[str, Counter] = defaultdict(Counter)
                for lang, text in zip(langs[part], texts[part]):
                    if text and _WORD.search(text):
                        step = np.rint(STEPS * np.sqrt(class_counts(text) / len(text))).astype(int)
                        shares[lang][np.arange(len(CLASSES)), step] += 1
                        some[lang].update(text.lower().split())
                for lang, counts in some.items():
                    total = counts.total()
                    totals[lang] += total
                    words[lang].update({w: n for w, n in counts.items() if n >= total * common_share / 10})
        rows = [(lang, "class", f"{c} {i}", int(table[c, i])) for lang, table in shares.items() for c, i in np.argwhere(table)]
        rows += [(lang, "all", "", n) for lang, n in totals.items()]
        rows += [(lang, "word", w, n) for lang, c in words.items() for w, n in c.items()]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "kind", "item", "n"])

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    # Read twice below, so the sums are stored instead of building all histograms again.
    partial = rows.mapInArrow(count, "lang string, kind string, item string, n long")
    counts = checkpointed(partial.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    totals = counts.where("kind = 'all'").select("lang", F.col("n").alias("total"))
    kept = counts.join(totals, "lang").where((F.col("kind") != "word") | (F.col("n") >= F.col("total") * common_share * 0.9))
    found: dict[str, dict[str, dict[str, int]]] = defaultdict(lambda: {"class": {}, "word": {}, "all": {}})
    for row in kept.collect():
        found[row.lang][row.kind][row.item] = row.n
    candidates = {lang: frozenset(f["word"]) for lang, f in found.items()}

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    words[lang].update(filter(candidates.get(lang, frozenset()).__contains__, text.lower().split()))
        columns = list(zip(*((lang, w, n) for lang, c in words.items() for w, n in c.items()))) or [[]] * 3
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "item", "n"])

    exact = rows.mapInArrow(count_candidates, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    for f in found.values():
        f["word"] = {}
    for row in exact.collect():
        if row.n >= found[row.lang]["all"].get("", 0) * common_share:
            found[row.lang]["word"][row.item] = row.n
    return [
        _reference(f["class"], f["word"], f["all"][""]) for _, f in sorted(found.items())
        if f["all"].get("", 0) >= min_words and sum(n for item, n in f["class"].items() if item.startswith("0 ")) >= min_documents
    ]


def _reference(steps: dict[str, int], words: dict[str, int], total: int) -> Reference:
    table = np.zeros((len(CLASSES), STEPS + 1))
    for item, n in steps.items():
        table[tuple(map(int, item.split()))] = n
    medians = (np.cumsum(table, axis=1) >= table.sum(axis=1, keepdims=True) / 2).argmax(axis=1)
    common = sorted(words)
    counts = [words[w] for w in common]
    return Reference((medians / STEPS) ** 2, tuple(common), np.array([*counts, total - sum(counts)], dtype=float))


class Languages:
    """The references side by side, so that a text is compared with all of them at once."""

    def __init__(self, references: list[Reference]):
        self.classes = np.array([r.classes for r in references])
        self.common = [r.common for r in references]
        self.words = np.zeros((len(references), max((len(r.words) for r in references), default=1)))
        for row, r in zip(self.words, references):
            row[: len(r.words)] = r.words

    def closest(self, text: str, min_words: int) -> tuple[float | None, float | None]:
        """Class and word distance from the language with the smallest sum; the word distance only from ``min_words`` on."""
        if not len(self.classes) or not text:
            return None, None
        by_class = js_distances(class_counts(text), self.classes)
        words = text.lower().split()
        if len(words) < min_words:
            return float(by_class.min()), None
        found, counts = Counter(words), np.zeros_like(self.words)
        for row, common in zip(counts, self.common):
            row[: len(common)] = [found[w] for w in common]
            row[len(common)] = len(words) - row.sum()
        by_word = js_distances(counts, self.words)
        best = int((by_class + by_word).argmin())
        return float(by_class[best]), float(by_word[best])


def quality_verdict(
    references: list[Reference],
    max_class_distance: float = 0.19,
    max_short_class_distance: float = 0.25,
    max_word_distance: float = 0.285,
    min_words: int = 100,
) -> Callable[[Column | str], Column]:
    """A function of a text column that returns its statistics, distances and whether the document is kept.

    Base rules come first: fewer than 50 words, or more than half the words in repeated runs of three, fail. Without
    references (no document has a language) the base rules alone decide. Texts under ``min_words`` words, where one long number
    changes the class shares, have a looser limit of their own and no word distance. A null text has no words and fails.
    """

    languages = Languages(references)

    def judge(text: str | None) -> tuple:
        text = text or ""
        words = _WORD.findall(text)
        repeats = repeated_words(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        by_class, by_word = languages.closest(text, min_words)
        limit = max_class_distance if len(words) >= min_words else max_short_class_distance
        kept = not failed and (by_class or 0) <= limit and (by_word or 0) <= max_word_distance
        symbols = sum(text.count(c) for c in _SYMBOLS)
        return len(words), sum(map(len, words)), symbols, repeated_lines(text), repeats, failed, by_class, by_word, kept

    @F.pandas_udf(VERDICT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=[c.split()[0] for c in VERDICT.split(", ")])

    return verdict


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    verdict = quality_verdict(language_references(docs))
    return docs.select("doc_id", verdict("text").alias("verdict")).select("doc_id", "verdict.*")
