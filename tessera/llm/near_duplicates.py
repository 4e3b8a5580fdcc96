"""Documents whose word shingles overlap: an exact Jaccard join behind MinHash candidates.

1. Texts with the same set of shingles are copies. They form one node from here on.
2. Each set gets MinHash values, cut into bands. Only sets that agree in a whole band can be candidates. At the default
   120 values in bands of three, a pair at the threshold of 0.8 agrees in none of them once in three million million times.
3. Texts that share a band meet, first with one text of each bucket, then where that leaves a bucket in several classes. MinHash values
   are compared a few at a time, and a pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold falls below the tolerance, which is rarer still for a pair at 0.8. What remains is compared exactly.
4. Links are counted within each class, where every two texts are compared exactly. No link leads out of a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.meetings import Meeting, components, stored
from tessera.llm.membership import likely_in
from tessera.sources.tables import read_table

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # an odd number, so its powers can be divided out again


@lru_cache
def _is_word_character() -> np.ndarray:
    return np.array([chr(i).isalnum() for i in range(0x110000)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo two to the 64th."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each run of letters and digits, in order, in lower case.

    A running sum of characters times powers of the base gives every word as a difference of two sums.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = _is_word_character()[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(12, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def shingle_hashes(text: str | None, words_each: int = 5) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of lower-case words; a shorter text is one run, one without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = min(words_each, len(words))
    runs = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + words[i : len(words) - n + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX
    runs = np.sort(runs ^ (runs >> np.uint64(29)))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


@lru_cache
def _functions(count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(count)).integers(0, 1 << 31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def min_hashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.full(count, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(short), 4096):
        found = np.minimum(found, (_functions(count) * short[at : at + 4096]).min(axis=1))
    return found


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit key per band of ``rows`` values."""
    keys = np.arange(len(values) // rows, dtype=np.uint64)
    for i in range(rows):
        keys = (keys ^ (keys >> np.uint64(31))) * _MIX + values[i::rows].astype(np.uint64)
    return (keys ^ (keys >> np.uint64(30))).view(np.int64)


@lru_cache
def fewest_agreements(count: int, threshold: float, tolerance: float, step: int = 16) -> tuple[tuple[int, int], ...]:
    """After each ``step`` compared values, the fewest agreements with which a pair stays in.

    With a uniform prior, n agreements of m values leave a Beta(n + 1, m - n + 1) posterior for the similarity; a pair
    stays while the part of it above the threshold is at least ``tolerance``.
    """
    grid = np.linspace(0, 1, 4001)[1:-1]
    found = []
    for m in range(step, count + 1, step):
        for n in range(m + 1):
            log = n * np.log(grid) + (m - n) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                found.append((m, n))
                break
    return tuple(found)


def _ratio(threshold: float) -> tuple[int, int]:
    """The threshold as a fraction, since products of floating-point numbers may miss a pair that lies exactly on it."""
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()


def count_links(sets: list[np.ndarray], sides: np.ndarray | None, copies: np.ndarray, threshold: float) -> np.ndarray:
    """For each set the copies of all sets that it is linked to; if there are sides, only of those on another side."""
    sizes = np.array([len(s) for s in sets])
    _, place, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(place, kind="stable")]
    ends, stops = np.cumsum(common), np.cumsum(sizes)
    above, below = _ratio(threshold)
    found = np.zeros(len(sets), dtype=np.int64)
    for i, stop in enumerate(stops):
        holders = [owners[ends[p] - common[p] : ends[p]] for p in place[stop - sizes[i] : stop] if common[p] > 1]
        if holders:
            shared = np.bincount(np.concatenate(holders), minlength=len(sets))
            linked = below * shared >= above * (sizes + sizes[i] - shared)
            linked &= np.arange(len(sets)) != i if sides is None else sides != sides[i]
            found[i] = copies[linked].sum()
    return found


class _Texts(Meeting):
    """Texts with their shingles and MinHash values."""

    def __init__(self, members: list[tuple[int, int, int, bytes]], threshold: float, tolerance: float, count: int):
        super().__init__(members)
        self.arrays = [shingle_hashes(m[3].decode()) for m in members]
        self.sizes = np.array([len(a) for a in self.arrays])
        self.sets: dict[int, set[int]] = {}
        self.values = np.stack([min_hashes(a, count) for a in self.arrays])
        self.ratio, self.stay = _ratio(threshold), fewest_agreements(count, threshold, tolerance)

    def candidates(self, i: int, rest: np.ndarray) -> np.ndarray:
        # Sets whose sizes differ too much cannot reach the threshold.
        small, large = np.minimum(self.sizes[rest], self.sizes[i]), np.maximum(self.sizes[rest], self.sizes[i])
        rest = rest[self.ratio[1] * small >= self.ratio[0] * large]
        agreed, done = np.zeros(len(rest), dtype=int), 0
        for m, fewest in self.stay:
            agreed += (self.values[rest, done:m] == self.values[i, done:m]).sum(axis=1)
            done, keep = m, agreed >= fewest
            rest, agreed = rest[keep], agreed[keep]
        return rest

    def similar(self, i: int, j: int) -> bool:
        common = len(self.shingles(i) & self.shingles(j))
        return self.ratio[1] * common >= self.ratio[0] * (self.sizes[i] + self.sizes[j] - common)

    def shingles(self, i: int) -> set[int]:
        """The shingles of text ``i`` as a set, made when a pair needs it."""
        if i not in self.sets:
            self.sets[i] = set(self.arrays[i].tolist())
        return self.sets[i]


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    tolerance: float = 1e-15,
    bands: int = 40,
    rows: int = 3,
    block_chars: int = 4_000_000,
    counted: bool = False,
) -> DataFrame:
    """doc_id, class_id and linked_to of every row, and n_links if ``counted``.

    Two documents are linked when the Jaccard similarity of their five-word shingles is at least ``threshold``. ``class_id`` is the smallest
    doc_id that is connected by links. ``linked_to`` lists documents that this one is linked to: not all of them, since many near copies have too
    many pairs to list, but the pairs of all rows together connect every class, and each was compared exactly or is a pair of copies. It
    is empty for documents without a link and for some first ones. Documents without words are linked to none.
    ``n_links`` is the number of all other rows that this one is linked to, copies included. Every two texts of a class are compared for it,
    which takes time with the square of the largest classes, in tasks of bounded size.
    A row with a null doc_id has a null class and no links. Rows that share a doc_id count as copies when their
    texts are equal, else as one document with several texts. Other columns are not read.
    """
    count = bands * rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                hashes = shingle_hashes(text)
                if len(hashes):
                    found.append((xxhash.xxh3_128_digest(hashes.tobytes()), len(text), band_keys(min_hashes(hashes, count), rows)))
                else:
                    found.append((None, len(text or ""), None))
            kinds = (pa.binary(), pa.int64(), pa.list_(pa.int64()))
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
            yield pa.record_batch([batch.column(0), batch.column(2), *columns], names=["id", "print", "shingles", "size", "keys"])

    # A doc_id may have several texts, so a row is known by its id and a fingerprint of its text.
    source = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).withColumn("print", F.xxhash64("text"))
    sketches = stored(source.mapInArrow(sketch, "id long, print long, shingles binary, size long, keys array<long>"), "sketches")
    named = sketches.where("id is not null and shingles is not null")
    texts = named.groupBy("shingles").agg(F.min(F.struct("id", "print", "size", "keys")).alias("first"), F.count("*").alias("copies"))
    texts = stored(texts.select("shingles", "copies", "first.*"), "texts")

    def meeting(members: list[tuple[int, int, int, bytes]]) -> Meeting:
        return _Texts(members, threshold, tolerance, count)

    whole = source.where("id is not null").withColumn("text", F.col("text").cast("binary"))
    links, roots = components(whole, texts, meeting, block_chars)
    pairs = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("other"))
    partners = pairs.groupBy("id").agg(F.sort_array(F.collect_set("other")).alias("others"))
    placed = texts.join(roots, "id", "left").withColumn("class_id", F.coalesce("root", "id"))
    classes = placed.join(partners, "id", "left").select("shingles", F.col("id").alias("first"), "class_id", "others", "copies")
    if counted:
        classes = classes.join(_links_in_classes(whole, placed, threshold, 4 * block_chars), "shingles", "left")
    own = sketches.select(F.col("id").alias("doc_id"), F.when(F.col("id").isNotNull(), F.col("shingles")).alias("shingles"))
    # Copies are linked to the first one of them.
    linked_to = F.when(F.col("doc_id") != F.col("first"), F.array("first")).otherwise(F.coalesce("others", F.array().cast("array<long>")))
    n_links = [(F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_links")] if counted else []
    return own.join(classes, "shingles", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), linked_to.alias("linked_to"), *n_links)


def _links_in_classes(source: DataFrame, texts: DataFrame, threshold: float, block: int) -> DataFrame:
    """shingles and n, the rows with other shingles that each text is linked to. Texts of about ``block`` characters meet in one task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, p, q), group in groupby(rows, key=lambda r: r[:3]):
            # Rows that repeat an id and a text come more than once.
            members = {r[3]: r[4:] for r in group}
            sides, copies = (np.array([m[i] for m in members.values()]) for i in (0, 1))
            found = count_links([shingle_hashes(m[2].decode()) for m in members.values()], None if p == q else sides, copies, threshold)
            yield pa.record_batch([pa.array(members, pa.binary()), pa.array(found, pa.int64())], names=["shingles", "n"])

    totals = texts.groupBy("class_id").agg(F.count("*").alias("texts"), F.sum("size").alias("total")).where("texts > 1")
    parts = F.ceil(F.col("total") / block).cast("int")
    members = texts.join(totals.select("class_id", parts.alias("parts")), "class_id")
    members = members.withColumn("part", F.pmod(F.xxhash64("shingles"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = stored(members.select(
        "class_id", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "shingles", "part", "copies", "id", "print"
    ), "classes")
    sent = likely_in(source, met, "id", "print").join(met, ["id", "print"]).select("class_id", "p", "q", "shingles", "part", "copies", "text")
    sent = sent.repartition("class_id", "p", "q").sortWithinPartitions("class_id", "p", "q")
    return stored(sent.mapInArrow(count, "shingles binary, n long"), "counts").groupBy("shingles").agg(F.sum("n").alias("n"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document, its number of links, and the pairs that hold the classes together."""
    return similar_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), counted=True)
