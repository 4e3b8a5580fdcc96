"""Row-level rule checks: name the rules a row breaks, summarize them, and split clean from failing rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules a row breaks, sorted ascending, as an array (empty when it passes).

    A rule whose condition is null (undecidable) is not counted as broken.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with the rows breaking it and their share of all rows, from a single pass."""
    aggs = [F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(f"_r{i}") for i, cond in enumerate(rules.values())]
    totals = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("n_rows")) for i, name in enumerate(rules)
    ]))
    return totals.select("_total", stacked.alias("s")).select(
        F.col("s.rule").alias("rule"), F.col("s.n_rows").alias("n_rows"),
        F.when(F.col("_total") > 0, F.col("s.n_rows") / F.col("_total")).alias("share"),
    )


def repeated_key_count(df: DataFrame, key: str, rule: str = "repeated_key") -> DataFrame:
    """One row: how many rows share their ``key`` with another row, and their share of all rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_total"),
    ).select(
        F.lit(rule).alias("rule"), "n_rows", F.when(F.col("_total") > 0, F.col("n_rows") / F.col("_total")).alias("share")
    )
