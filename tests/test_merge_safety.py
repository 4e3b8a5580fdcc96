"""Merges keep every key when settings change between batches, and jobs run without preset folders."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tessera.plans.trips import UPSERT_COLUMNS, merge_trips, read_merged_trips
from tessera.session import fresh_dir


def _trips(spark, first, last, total):
    rows = spark.range(first, last).select(F.format_string("trip-%s", "id").alias("unique_key"), F.lit(float(total)).alias("trip_total"))
    kinds = {"trip_start_timestamp": "timestamp_ntz", "trip_end_timestamp": "timestamp_ntz", "trip_seconds": "long", "taxi_id": "string", "tips": "double"}
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c) for c in UPSERT_COLUMNS])


def test_shuffle_partitions_may_change_between_batches(spark):
    target, before = fresh_dir(spark, "trips"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        assert merge_trips(target, _trips(spark, 0, 40, 1), "a")
        spark.conf.set("spark.sql.shuffle.partitions", "6")
        assert merge_trips(target, _trips(spark, 0, 10, 2), "b")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {r.unique_key: r.trip_total for r in read_merged_trips(spark, target).collect()}
    assert got == {f"trip-{i}": 2.0 if i < 10 else 1.0 for i in range(40)}


def test_jobs_run_without_a_preset_checkpoint_folder(sf001, tmp_path):
    code = f"""
from pyspark.sql import SparkSession
from tessera.plans import posts, trips
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
small = {os.path.join(os.path.dirname(sf001), "sf0.001")!r}
for job in (trips.run_taxi_area_reachability, trips.run_taxi_area_rank, posts.run_approx_top_code_words):
    assert job(spark, small).count() > 0
"""
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYSPARK_PYTHON": sys.executable}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=400, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
