"""Ranking and ordered scans within groups.

``top_k_within`` keeps the first k rows per group. Spark plans a row_number
filter as a WindowGroupLimit that also runs before the shuffle, so each task
sends at most k rows per group and no group is ever gathered whole.

Numbering every row of a group, or pairing each row with its predecessor,
needs the whole group in order. A plain window sorts a whole group inside one
task, which does not scale when one group holds a large share of the rows (a
language among five, or one taxi with a tenth of all trips). ``slice_in_order``
range-partitions the rows on (group, order) instead: even one huge group is
spread over many slices, each slice is processed locally, and a small table
with one row per (group, slice) carries counts and boundary rows across
slices. That table has at most slices + groups rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root

SLICE = "_slice"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating nulls as equal (groups may be keyed by null), keeping one copy of each."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def rows_of_groups(df: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` (nulls equal) occur in ``chosen``."""
    return join_null_safe(df, chosen.select(*keys).distinct(), keys, "left_semi")


def top_k_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` by ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "rank") -> DataFrame:
    """The global first k rows with their rank, planned as a bounded partial and final top-k."""
    ranked = df.orderBy(*_cols(order)).limit(k)
    return ranked.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))


def slice_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], slices: int | None = None, row_number: str | None = None
) -> DataFrame:
    """``df`` range-partitioned on (keys, order) with each row's slice number in ``_slice``.

    With ``row_number``, each slice is sorted and this column numbers its rows in steps of one.
    The result is checkpointed to the shared folder, which fixes the slice of
    every row for all later uses and cuts the lineage.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sliced = df.repartitionByRange(n, *_cols(keys), *_cols(order))
    if row_number:
        sliced = sliced.sortWithinPartitions(*_cols(keys), *_cols(order)).withColumn(row_number, F.monotonically_increasing_id())
    return sliced.withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
    slices: int | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Number every row 1, 2, ... within its group of ``keys`` by ``order`` (a total order).

    With ``copies``, each input row stands for that many identical rows and is
    returned that many times with consecutive numbers; identical rows can then
    be counted by an aggregate first, so no slice ever holds a large group of
    copies. Without it, rows are shuffled once: a row's number follows from its
    place in its slice.
    """
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    if not copies:
        placed = slice_in_order(df, keys, order, slices, row_number="_place")
        groups = placed.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
        offsets = groups.select(*keys, SLICE, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
        ranked = join_null_safe(placed, offsets, [*keys, SLICE])
        return ranked.withColumn(name, (F.col("_place") + F.col("_offset")).cast("int")).drop(SLICE, "_place", "_offset")
    sliced = slice_in_order(df, keys, order, slices)
    w = Window.partitionBy(SLICE, *keys).orderBy(*_cols(order))
    weight = F.col(copies)
    local = sliced.withColumn("_local", F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counts = sliced.groupBy(*keys, SLICE).agg(F.sum(weight).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = join_null_safe(local, offsets, [*keys, SLICE])
    last = F.col("_offset") + F.col("_local")
    first = (last - F.col(copies) + 1).cast("int")
    numbered = numbered.withColumn(name, F.explode(F.sequence(first, last.cast("int"))))
    return numbered.drop(SLICE, "_local", "_offset")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """Each row with ``cols`` of the row before it in its group (null for a group's first row)."""
    sliced = slice_in_order(df, keys, order, slices)
    w = Window.partitionBy(SLICE, *keys).orderBy(*_cols(order))
    local = sliced.select(
        "*",
        F.row_number().over(w).alias("_local"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
    )
    # The last row of each (group, slice), and for each slice the last row of the group's previous slice.
    last = local.where("_last").select(*keys, SLICE, F.struct(*cols).alias("_row"))
    carried = last.select(
        *keys, SLICE, F.lag("_row").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_carry")
    )
    firsts = join_null_safe(local.where(F.col("_local") == 1), carried, [*keys, SLICE], "left")
    firsts = firsts.select(
        *[c for c in local.columns if not c.startswith(prefix) or c[len(prefix):] not in cols],
        *[F.col(f"_carry.{c}").alias(prefix + c) for c in cols],
    )
    rest = local.where(F.col("_local") > 1)
    return rest.unionByName(firsts).drop(SLICE, "_local", "_last")


def with_sums_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str], prefix: str = "before_", slices: int | None = None
) -> DataFrame:
    """Each row with the sums of ``cols`` over the rows before it in its group by ``order`` (a total order); 0 for a group's first row."""
    sliced = slice_in_order(df, keys, order, slices)
    zero = F.lit(0)
    rows = Window.partitionBy(SLICE, *keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select("*", *[F.coalesce(F.sum(c).over(rows), zero).alias(f"_local_{c}") for c in cols])
    parts = sliced.groupBy(*keys, SLICE).agg(*[F.sum(c).alias(f"_part_{c}") for c in cols])
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, SLICE, *[F.coalesce(F.sum(f"_part_{c}").over(earlier), zero).alias(f"_offset_{c}") for c in cols])
    joined = join_null_safe(local, offsets, [*keys, SLICE])
    return joined.select(*df.columns, *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(prefix + c) for c in cols])
