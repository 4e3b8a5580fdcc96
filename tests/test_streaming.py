"""Streaming jobs end equal to their batch jobs, whatever the batch boundaries, across a stop and restart."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import air, posts, trips
from tessera.sources.tables import PM10_HOURLY, QUESTIONS, TAXI_TRIPS, read_table
from tessera.streaming import jobs


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files of consecutive rows, in table order (one sub-folder each)."""
    n = df.count()
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    order = numbered.select("_row").orderBy("_row").collect()
    bounds = [order[(i * n) // parts]["_row"] for i in range(parts)] + [order[-1]["_row"] + 1]
    chunks = numbered.withColumn(
        "_part", sum((F.col("_row") >= F.lit(b)).cast("int") for b in bounds[1:-1])
    ).drop("_row")
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"chunk-{i}")
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(chunk: str, source: str) -> None:
    """Make a written chunk visible to the stream by moving its data file into the watched folder."""
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(chunk):
        if name.endswith(".parquet"):
            os.rename(os.path.join(chunk, name), os.path.join(source, f"{os.path.basename(chunk)}-{name}"))


def _run_in_two_goes(spark, table, stream_fn, parts=4):
    root = tempfile.mkdtemp(prefix="stream-test-")
    chunks = _split(table, os.path.join(root, "chunks"), parts)
    source = os.path.join(root, "source")
    paths = jobs.StreamPaths(source, os.path.join(root, "ckpt"), os.path.join(root, "result"), os.path.join(root, "clean"))
    for c in chunks[: parts // 2]:
        _publish(c, source)
    stream_fn(spark, paths, files_per_batch=1)
    for c in chunks[parts // 2:]:
        _publish(c, source)
    stream_fn(spark, paths, files_per_batch=1)
    stream_fn(spark, paths, files_per_batch=1)
    return paths


def _same(a, b):
    ca, cb = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert ca == cb


def test_language_popularity_stream(spark, sf001):
    q = read_table(spark, sf001, QUESTIONS)
    p = _run_in_two_goes(spark, q, jobs.language_popularity_stream)
    _same(jobs.read_latest_result(spark, p.result).select("language", "n_questions"), posts.language_popularity(q))


def test_dollars_per_minute_stream(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    p = _run_in_two_goes(spark, t, jobs.dollars_per_minute_stream)
    got = jobs.read_upserted_result(spark, p.result, "taxi_id").select("taxi_id", "dollars_per_minute")
    want = trips.taxi_dollars_per_minute(t)
    g = {r.taxi_id: r.dollars_per_minute for r in got.collect()}
    w = {r.taxi_id: r.dollars_per_minute for r in want.collect()}
    assert g.keys() == w.keys() and all(abs(g[k] - w[k]) < 1e-9 for k in g)


def test_area_hourly_stream(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    p = _run_in_two_goes(spark, t, jobs.area_hourly_stream)
    got = jobs.read_upserted_result(spark, p.result, "pickup_area", "hour").select("pickup_area", "hour", "n_trips", "revenue")
    distinct_rows = t.dropDuplicates()
    want = distinct_rows.groupBy(
        F.col("pickup_community_area").alias("pickup_area"),
        F.date_trunc("hour", "trip_start_timestamp").cast("timestamp_ntz").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.sum(F.col("trip_total").cast("decimal(12,2)")).cast("double").alias("revenue"))
    _same(got, want)


def test_pm10_latest_stream(spark, sf001):
    r = read_table(spark, sf001, PM10_HOURLY)
    p = _run_in_two_goes(spark, r, jobs.pm10_latest_stream)
    got = air.read_merged_readings(spark, p.result)
    want = air.pm10_latest_readings(r).drop("n_versions").select(*got.columns)
    _same(got, want)


def test_trip_quarantine_stream(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    p = _run_in_two_goes(spark, t, jobs.trip_quarantine_stream)
    bad = jobs.read_appended_results(spark, p.result).select("unique_key", "taxi_id", "failed_rules")
    clean = jobs.read_appended_results(spark, p.extra)
    _, want_bad = trips.split_checked_trips(t)
    _same(bad, want_bad.select("unique_key", "taxi_id", "failed_rules"))
    assert bad.count() + clean.count() == t.count()


@pytest.mark.parametrize("runner", [
    jobs.run_stream_language_popularity, jobs.run_stream_taxi_dollars_per_minute, jobs.run_stream_area_hourly_trips,
    jobs.run_stream_pm10_latest, jobs.run_stream_trip_quarantine,
])
def test_runners_read_the_table_file(spark, sf001, runner):
    assert runner(spark, sf001).count() > 0
