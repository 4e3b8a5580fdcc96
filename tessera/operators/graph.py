"""Iterative graph computations expressed as joins and aggregates over edge tables.

Each iteration is one join of the current vector with the edges and one
aggregate; several iterations are chained per Spark job and the result is
checkpointed between jobs, which cuts the lineage and bounds plan size. Only
convergence scalars ever reach the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """PageRank scores (summing to 1) of the weighted graph ``edges(src, dst, w)``.

    Nodes are all ends of edges. Rank of a node without out-edges is spread
    evenly over all nodes. Instead of carrying that spread as a scalar in every
    step, the scores solve y = (1-d)/N + d·P·y over the out-edges only and are
    normalized once at the end, which gives the same fixed point.

    The steps y ← b + d·P·y end when no entry moves by more than ``tol``.
    """
    spark = edges.sparkSession
    nodes = checkpointed(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, score double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    # a(row, col): how much of col's score flows to row in one damped step.
    flows = edges.join(out_w, "src").select(
        F.col("dst").alias("row"), F.col("src").alias("col"), (F.lit(damping) * F.col("w") / F.col("_out")).alias("v")
    )
    a = checkpointed(flows.groupBy("row", "col").agg(F.sum("v").alias("v")))
    b = nodes.select("node", F.lit((1.0 - damping) / n).alias("s"))
    y = _fixed_point(a, b, tol)
    total = y.agg(F.sum("s")).first()[0]
    return y.select("node", (F.col("s") / F.lit(total)).alias("score"))


def _apply(a: DataFrame, x: DataFrame) -> DataFrame:
    """a·x for a sparse matrix a(row, col, v) and a vector x(node, s)."""
    return a.join(x, a.col == x.node).groupBy(F.col("row").alias("node")).agg(F.sum(F.col("v") * F.col("s")).alias("s"))


def _add(x: DataFrame, y: DataFrame) -> DataFrame:
    return x.unionByName(y).groupBy("node").agg(F.sum("s").alias("s"))


def _fixed_point(a: DataFrame, b: DataFrame, tol: float, unroll: int = 10) -> DataFrame:
    """y ← b + a·y, several steps per Spark job, until no entry moves by more than ``tol`` in a job.

    ``a`` shrinks every vector by the damping factor, so the steps always converge.
    """
    y = b
    while True:
        prev = y
        for _ in range(unroll):
            y = _add(b, _apply(a, y))
        y = checkpointed(y)
        change = y.join(prev.withColumnRenamed("s", "_prev"), "node").agg(F.max(F.abs(F.col("s") - F.col("_prev")))).first()[0]
        if change <= tol:
            return y


def earliest_arrivals(trips: DataFrame, start: int, t1) -> DataFrame:
    """Areas reachable from ``start`` by time-respecting chains of ``trips(pu, do, s, e)``.

    Round h keeps, per area, the earliest arrival over chains of at most h
    trips; an area's fewest trips is the first round that reaches it. A trip
    can follow a chain when it picks up where the chain ended, no earlier than
    its arrival. Rounds stop when no arrival improves.
    """
    spark = trips.sparkSession
    legs = checkpointed(trips.select("pu", "do", "s", "e"))
    reach = spark.createDataFrame([(start, 0, t1)], "area bigint, min_hops int, arr timestamp_ntz")
    for h in count(1):
        step = legs.join(reach, (legs.pu == reach.area) & (legs.s >= reach.arr)).groupBy(F.col("do").alias("area")).agg(
            F.min("e").alias("_new")
        )
        merged = checkpointed(reach.join(step, "area", "full_outer").select(
            "area",
            F.coalesce("min_hops", F.lit(h)).cast("int").alias("min_hops"),
            F.least("arr", "_new").alias("arr"),
            (F.col("arr").isNull() | (F.col("_new") < F.col("arr"))).alias("_improved"),
        ))
        improved = merged.where("_improved").count()
        reach = merged.drop("_improved")
        if improved == 0:
            return reach
