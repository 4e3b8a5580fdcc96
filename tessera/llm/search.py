"""Ranked search of all documents for a set of queries, by the best position algorithm.

1. One pass over the texts counts how often each document holds the queries' terms. Only these counts are stored.
2. How many documents hold a term, and how long documents are on average, are aggregates over all of them.
3. Tasks turn their documents' counts into one list per term, ordered by impact. For each query the lists are read from the top. A document met
   in one list is looked up in all others at once, which marks its place there too. The best position of a list is the end
   of its unbroken run of marked places. No document still unseen can score more than the impacts at the best positions together, so
   reading stops when the k-th best score lies strictly above that sum.
4. A task returns at most k documents per query, from which the k best of all are taken.

Queries are taken in blocks of a fixed number of terms, so what each task holds of them has a bound; every block is compared with all documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_within
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

# Terms are runs of ASCII letters and digits and of anything beyond ASCII. All other bytes become blanks, capitals become small.
_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_LETTERS = bytes(ord(chr(i).lower()) if i < 128 and i in _KEPT else i if i in _KEPT else 32 for i in range(256))


def terms_of(data: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (data or b"").translate(_LETTERS).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term's occurrences add to a document's score; long documents need more of them."""
    relative = 25 + 75 * lengths * documents // all_terms
    return weights * (1_000_000_000 * times // (1000 * times + 8 * relative))


class ImpactLists:
    """The lists of one group of documents, with direct access by document."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, terms: np.ndarray, values: np.ndarray, vocabulary: int):
        self.ids, self.terms, self.values = ids, terms, values
        self.starts = np.concatenate(([0], np.cumsum(counts)))
        owner = np.repeat(np.arange(len(ids)), counts)
        order = np.lexsort((-values, terms))
        self.heads = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.listed, self.ordered = owner[order], values[order]
        self.place = np.empty(len(terms), dtype=np.int64)
        self.place[order] = np.arange(len(terms)) - self.heads[terms[order]]
        self.slot = np.full(vocabulary, -1)

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best documents of this group and of ``best``, highest first."""
        sizes = self.heads[terms + 1] - self.heads[terms]
        terms, repeats, sizes = terms[sizes > 0], repeats[sizes > 0], sizes[sizes > 0]
        if not len(terms):
            return best
        heads, firsts = self.heads[terms], np.cumsum(sizes) - sizes
        self.slot[terms] = np.arange(len(terms))
        marked, seen = np.zeros(sizes.sum(), dtype=bool), np.zeros(len(self.ids), dtype=bool)
        positions, depth, step = np.zeros(len(terms), dtype=np.int64), 0, 16
        while True:
            reached = np.minimum(depth + step, sizes)
            rows = np.concatenate([self.listed[h + depth : h + r] for h, r in zip(heads, reached) if r > depth])
            new = np.unique(rows[~seen[rows]])
            seen[new] = True
            # Direct access: all counts of the new documents, of which those of the query's terms matter.
            lengths = self.starts[new + 1] - self.starts[new]
            at = np.arange(lengths.sum()) + np.repeat(self.starts[new] - (np.cumsum(lengths) - lengths), lengths)
            slots = self.slot[self.terms[at]]
            at, owner, slots = at[slots >= 0], np.repeat(np.arange(len(new)), lengths)[slots >= 0], slots[slots >= 0]
            marked[firsts[slots] + self.place[at]] = True
            # Sums stay far below 2^53, where doubles are exact.
            scores = np.bincount(owner, self.values[at] * repeats[slots], len(new)).astype(np.int64)
            best = _best(np.concatenate((best[0], scores)), np.concatenate((best[1], self.ids[new])), k)
            limit = 0
            for i, (first, size) in enumerate(zip(firsts, sizes)):
                rest = marked[first + positions[i] : first + size]
                positions[i] = size if rest.all() else positions[i] + rest.argmin()
                if positions[i] < size:
                    limit += repeats[i] * self.ordered[heads[i] + positions[i] - 1]
            if (positions == sizes).all() or len(best[0]) == k and best[0][-1] > limit:
                self.slot[terms] = -1
                return best
            depth, step = depth + step, 2 * step


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0 and their ids; equal scores by ascending id."""
    if len(scores) > 4 * k:
        high = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _blocks(queries: DataFrame, most_terms: int) -> Iterator[tuple[list, list[Counter]]]:
    """Query ids and their counted terms, in blocks of about ``most_terms`` terms."""
    ids, terms, size = [], [], 0
    for row in queries.toLocalIterator():
        ids.append(row[0])
        terms.append(Counter(t for text in row[1] for t in terms_of(bytes(text))))
        size += len(terms[-1])
        if size >= most_terms:
            yield ids, terms
            ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, most_terms: int = 500_000, group_counts: int = 2_000_000) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents with a score above 0 for each query of ``queries`` (item_id, text).

    ``docs`` has doc_id and text; other columns of both are not read. Null texts have no terms. Texts that share an item_id, also a null one, are one
    query, in which equal texts count once. A document row without an id counts in the statistics but is not ranked. Rows that
    share a doc_id are ranked one by one. Equal scores are ranked by ascending doc_id.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType
    result = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    texts = queries.select("item_id", F.col("text").cast("string").cast("binary").alias("text")).groupBy("item_id").agg(F.collect_set("text"))
    for ids, counted in _blocks(texts, most_terms):
        found = _search_block(source, counted, k, group_counts)
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {kind.simpleString()}")
        result = result.union(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return result


def _search_block(source: DataFrame, queries: list[Counter], k: int, group_counts: int) -> DataFrame:
    """query (its number), rank, doc_id and score for one block of queries."""
    spark = source.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    known = spark.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for data in batch.column(1):
                words = terms_of(data.as_py())
                held = Counter(map(number, words))
                held.pop(None, None)
                lengths.append(len(words))
                terms.extend(held.keys())
                times.extend(held.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (terms, times)]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    folder = fresh_dir(spark, "term-counts")
    source.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").write.parquet(folder)
    counts = spark.read.parquet(folder)
    documents, all_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = spark.sparkContext.broadcast(np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(numbers))], dtype=np.int64))
    wanted = spark.sparkContext.broadcast(
        [(np.array([numbers[t] for t in q], dtype=np.int64), np.array(list(q.values()), dtype=np.int64)) for q in queries]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(wanted.value)
        for ids, lengths, sizes, terms, times in _groups(batches, group_counts):
            values = impacts(weights.value[terms], times, np.repeat(lengths, sizes), documents, all_terms)
            lists = ImpactLists(ids, sizes, terms, values, len(weights.value))
            for i, (query, repeats) in enumerate(wanted.value):
                best[i] = lists.search(query, repeats, k, best[i])
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
        scores, ids = (np.concatenate([b[i] for b in best] or [nothing]) for i in range(2))
        yield pa.record_batch([pa.array(query, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    found = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "query int, doc_id long, score long")
    return top_k_within(found, ["query"], [F.desc("score"), "doc_id"], k).select("query", "rank", "doc_id", "score")


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """ids, lengths, numbers of terms, terms and times of documents that hold about ``most`` counts together."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        flat = [batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3)]
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), sizes, *flat))
        if sum(len(h[3]) for h in held) >= most:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark", "item_id", "text"))
