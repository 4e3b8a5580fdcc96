"""Components of similar texts, from the buckets in which candidates share a key.

1. Every text of a bucket is compared with the bucket's first text only. This is linear in the bucket's size, and the members of a large
   bucket are dealt out to many tasks, each with a copy of the first text.
2. Where a bucket's other members are not yet all connected, they are compared with each other, in blocks if they are many. Pairs that are
   connected already are left out.
3. Links become components by alternating star contractions.

So every pair of a bucket is either compared or known to be in one component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.membership import likely_in
from tessera.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new folder of the shared root."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(edges: DataFrame) -> DataFrame:
    """id and root (the smallest id of its component) of every id in an edge, from columns a and b.

    Each round hangs larger neighbours on the smallest one, then smaller neighbours too. Rounds end when the edges stop
    changing, at stars around the roots; their number grows with the logarithm of the longest path.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now, before = stored(now, "links"), None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.union(now.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(small.union(lowest).distinct(), "links")
    return now.select(F.col("u").alias("id"), F.col("v").alias("root"))


class Meeting:
    """Texts that meet in one task, from rows of id, the component that the id is in already, side and UTF-8 text."""

    def __init__(self, members: list[tuple[int, int, int, bytes]]):
        self.ids = [m[0] for m in members]
        self.roots, self.sides = (np.array([m[i] for m in members]) for i in (1, 2))

    def candidates(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Those of the texts ``rest`` that may be similar to text ``i``."""
        raise NotImplementedError

    def similar(self, i: int, j: int) -> bool:
        """Whether two texts are similar, from all that they hold."""
        raise NotImplementedError

    def links(self) -> Iterator[tuple[int, int]]:
        """Links between texts that were not connected before; texts of the same side meet only if there is no other side."""
        names, counts = np.unique(self.sides, return_counts=True)
        at = np.arange(len(self.ids))
        for i in np.flatnonzero(self.sides == names[counts.argmin()]).tolist():
            meets = self.sides != self.sides[i] if len(names) > 1 else at > i
            rest = np.flatnonzero(meets & (self.roots != self.roots[i]))
            for j in self.candidates(i, rest).tolist() if len(rest) else ():
                if self.roots[i] != self.roots[j] and self.similar(i, j):
                    self.roots[self.roots == self.roots[j]] = self.roots[i]
                    yield self.ids[i], self.ids[j]


def components(source: DataFrame, texts: DataFrame, meeting: Callable[[list[tuple[int, int, int, bytes]]], Meeting], block: int) -> tuple[DataFrame, DataFrame]:
    """The verified links (a, b) that hold components together, and the root (smallest id) of every linked id.

    ``source`` has id, print and text, with as many rows for each (id, print) as there may be. ``texts`` has one row of id, print, size and
    keys for each different text; texts that share one of their keys are candidates. Texts of about ``block`` of size together meet in one task.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("key", "p", "q", "id", "root", "side", "text"))))
        for _, group in groupby(rows, key=lambda r: r[:3]):
            found = list(meeting(list(dict.fromkeys(r[3:] for r in group))).links())
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    def linked(met: DataFrame) -> DataFrame:
        """Links among texts that meet, from columns key, p, q (which name a meeting), id, print, root and side."""
        met = stored(met, "meetings")
        sent = likely_in(source, met, "id", "print").join(met, ["id", "print"]).repartition("key", "p", "q").sortWithinPartitions("key", "p", "q")
        return stored(sent.select("key", "p", "q", "id", "root", "side", "text").mapInArrow(compare, "a long, b long"), "links")

    members = texts.select("id", "print", "size", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "print")).alias("first")).where("n > 1")
    shared = stored(shared.select("key", "first"), "buckets")
    places = stored(likely_in(members, shared, "key").join(shared, "key"), "places")
    number = F.xxhash64("id", "print")

    # A further task costs one more copy of the first text only, so these meetings are small.
    parts = F.ceil(8 * F.col("total") / block).cast("int")
    pairs = places.where("id != first.id or print != first.print").select("first", "id", "print", "size").distinct()
    totals = pairs.groupBy("first").agg(F.sum("size").alias("total"))
    name = [F.col("first.id").alias("key"), F.col("first.print").alias("p")]
    others = pairs.join(totals, "first").select(*name, F.pmod(number, parts).cast("int").alias("q"), "id", "print", F.col("id").alias("root"), F.lit(1).alias("side"))
    firsts = totals.select(*name, F.explode(F.sequence(F.lit(0), parts - 1)).alias("q"), "first.id", "first.print", F.col("first.id").alias("root"), F.lit(0).alias("side"))
    links = linked(others.unionByName(firsts))

    # Buckets whose members besides the first one are in more than one component.
    roots = stored(connected(links), "roots")
    rooted = places.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    parts = F.ceil(F.col("total") / block).cast("int")
    other_root = F.when(F.col("id") != F.col("first.id"), F.col("root"))
    open_keys = rooted.groupBy("key").agg(F.min(other_root).alias("low"), F.max(other_root).alias("high"), F.sum("size").alias("total")).where("low != high")
    blocks = rooted.join(open_keys.select("key", parts.alias("parts")), "key").withColumn("side", F.pmod(number, F.col("parts")).cast("int"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    more = linked(blocks.select("key", F.least("side", "other").alias("p"), F.greatest("side", "other").alias("q"), "id", "print", "root", "side"))
    return links.union(more), connected(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))
