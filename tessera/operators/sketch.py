"""Frequent items with bounded memory and a bounded shuffle, by Spark's own frequent-items sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, item_col: str, k: int, eps: float, groups: int = 64) -> DataFrame:
    """Up to ``k`` items with estimated counts ``est_n``, each within eps·N of the true count.

    Every item with more than N/k + eps·N occurrences is listed, and every listed
    item has at least N/k - eps·N, where N is the number of (non-null) items.
    The sketches of all splits are merged in ``groups`` groups first, so no task
    merges all of them.
    """
    # A sketch that tracks m items is off by at most 3.5 · 0.75 / m of all items; its size is a power of two times 0.75.
    tracked = max(k, int(0.75 * 2 ** math.ceil(math.log2(3.5 / eps))))
    named = items.select(F.col(item_col).cast("string").alias("item"), (F.spark_partition_id() % groups).alias("part"))
    partial = named.where("item is not null").groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"), F.count("item").alias("n")
    )
    # Grouped by a constant, so that no items give no row: there is no sketch to combine then.
    merged = partial.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    found = merged.select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {k}))"))
    return found.where(F.col("count") >= F.col("n") / k).select(F.col("item").alias(item_col), F.col("count").alias("est_n"))
