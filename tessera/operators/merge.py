"""Keyed merges into Parquet tables that only append.

A batch is committed as it is (``sources.commits``), so its cost does not depend on the size of the table, and a batch that is
delivered twice under one id is written once. Readers keep one winner for each key among all committed rows. The winner is a maximum,
so neither the order of the batches nor repeated rows matter. ``compact`` replaces all batches so far by their winners whenever
reading them has become slow; readers see either the batches or the compacted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import commits


def latest_per_key(df: DataFrame, key: Sequence[str], winner: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``winner`` columns, then by the remaining columns (nulls lowest)."""
    rest = [c for c in df.columns if c not in key and c not in winner]
    best = df.groupBy(*key).agg(F.max(F.struct(*winner, *rest)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in [*winner, *rest]]).select(*df.columns)


def read_merged(spark: SparkSession, target: str, key: Sequence[str], winner: Sequence[str]) -> DataFrame | None:
    """The current row of every key, or None before the first merge."""
    rows = commits.read_all(spark, target)
    return None if rows is None else latest_per_key(rows, key, winner)


def compact(spark: SparkSession, target: str, key: Sequence[str], winner: Sequence[str]) -> bool:
    """Replace what is committed so far by the current row of every key. Files stay, for readers that are still at them."""
    return commits.compact(spark, target, lambda rows: latest_per_key(rows, key, winner))
