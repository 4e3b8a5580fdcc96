"""Range-sliced ranking and predecessor lookup agree with plain windows, including across slice edges."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import rank_within, top_k, top_k_within, with_previous


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    # Made-up rows: group "hot" holds most of them, with ties on the value.
    rows = [("hot", rng.randint(0, 50), i) for i in range(600)]
    rows += [(f"g{j}", rng.randint(0, 5), 1000 + j * 10 + i) for j in range(20) for i in range(rng.randint(1, 6))]
    rows += [(None, 3, 5000), (None, 1, 5001)]
    return spark.createDataFrame(rows, "g string, v int, id int")


@pytest.mark.parametrize("slices", [1, 3, 7, 16])
def test_rank_within_matches_window(spark, skewed, slices):
    order = [F.desc("v"), F.asc("id")]
    got = {(r.g, r.id): r.rank for r in rank_within(skewed, ["g"], order, slices=slices).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.id): r.rank for r in skewed.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_global_rank_without_groups(spark, skewed):
    got = sorted((r.rank, r.id) for r in rank_within(skewed, [], [F.asc("id")], slices=5).collect())
    assert [r for r, _ in got] == list(range(1, skewed.count() + 1))
    assert [i for _, i in got] == sorted(r.id for r in skewed.collect())


@pytest.mark.parametrize("slices", [1, 4, 9])
def test_with_previous_matches_lag(spark, skewed, slices):
    order = ["v", "id"]
    got = {(r.g, r.id): (r.prev_v, r.prev_id) for r in with_previous(skewed, ["g"], order, ["v", "id"], slices=slices).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.id): (r.pv, r.pi) for r in skewed.select("g", "id", F.lag("v").over(w).alias("pv"), F.lag("id").over(w).alias("pi")).collect()}
    assert got == want


def test_top_k_helpers(spark, skewed):
    top = [(r.rank, r.id) for r in top_k(skewed, [F.desc("v"), F.asc("id")], 5).orderBy("rank").collect()]
    ordered = sorted(skewed.collect(), key=lambda r: (-r.v, r.id))[:5]
    assert top == [(i + 1, r.id) for i, r in enumerate(ordered)]
    per = top_k_within(skewed, ["g"], [F.desc("v"), F.asc("id")], 2)
    counts = {r.g: r["count"] for r in per.groupBy("g").count().collect()}
    assert counts["hot"] == 2 and all(c <= 2 for c in counts.values())


@pytest.mark.parametrize("slices", [1, 4])
def test_rank_with_copies_matches_expanded_rows(spark, slices):
    # Made-up groups where one row stands for many identical rows.
    rows = [("a", 5, 3), ("a", 7, 1), ("a", 7, 2), ("b", 1, 4), ("a", 2, 10)]
    df = spark.createDataFrame(rows, "g string, v int, copies long")
    got = sorted((r.g, r.v, r.rank) for r in rank_within(df, ["g"], ["v", "copies"], slices=slices, copies="copies").collect())
    expanded = sorted((g, v, c) for g, v, c in rows)
    want, counters = [], {}
    for g, v, c in expanded:
        for _ in range(c):
            counters[g] = counters.get(g, 0) + 1
            want.append((g, v, counters[g]))
    assert got == sorted(want)
