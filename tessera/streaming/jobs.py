"""Streaming jobs: running counts and sums in checkpointed state, merged into result tables.

Each job reads Parquet files as they appear, keeps its state in the
checkpoint folder, and writes each micro-batch with ``foreachBatch`` in a way
that is safe to replay: a batch's output is committed under its batch id and a
committed id is never written again, and keyed merges are idempotent. A
stopped job restarted on the same checkpoint continues where it stopped,
without losing or counting a row twice, and the final result does not depend
on batch boundaries.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import cents, rate_per_minute
from tessera.functions.time import hour_floor
from tessera.operators.merge import read_merged
from tessera.sources.commits import read_all, read_latest, write_committed
from tessera.plans import air, posts, trips



@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, keeps its checkpoint and writes its results."""

    source: str
    checkpoint: str
    result: str
    extra: str | None = None


def watch_pattern(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a pattern matching only it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.isFile(jpath):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None, schema=None) -> DataFrame:
    """A Parquet file stream; without ``schema``, that of the files already present."""
    pattern = watch_pattern(spark, path)
    reader = spark.readStream.schema(schema or spark.read.parquet(pattern).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _run(writer, checkpoint: str, until_caught_up: bool = True):
    """Start a stream; by default process what is available in as many batches as needed, then stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# ---------------------------------------------------------------- language popularity


def language_popularity_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                               until_caught_up: bool = True):
    """Running count of questions mentioning each language; each batch rewrites the (small) result table."""
    counts = posts.question_mentions(read_stream(spark, paths.source, files_per_batch)).groupBy("language").agg(
        F.count(F.lit(1)).alias("n_questions")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch, paths.result, f"{batch_id:012d}")

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write), paths.checkpoint, until_caught_up)


# ---------------------------------------------------------------- taxi earnings


def _keyed_upsert(target: str):
    """A foreachBatch writer that appends each batch's rows to ``target`` with the batch's number; later batches win."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch.withColumn("_batch", F.lit(batch_id).cast("long")), target, f"{batch_id:012d}")

    return write


def dollars_per_minute_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                              until_caught_up: bool = True):
    """Per-taxi running sums of exact cents and seconds; updated taxis are merged into the result table."""
    t = read_stream(spark, paths.source, files_per_batch)
    sums = (
        t.where(F.col("taxi_id").isNotNull() & F.col("trip_total").isNotNull() & F.col("trip_seconds").isNotNull())
        .groupBy("taxi_id")
        .agg(F.sum(cents(F.col("trip_total"))).alias("dollars"), F.sum("trip_seconds").alias("seconds"))
        .select("taxi_id", "dollars", "seconds", rate_per_minute(F.col("dollars"), F.col("seconds")).alias("dollars_per_minute"))
    )
    writer = sums.writeStream.outputMode("update").foreachBatch(_keyed_upsert(paths.result))
    return _run(writer, paths.checkpoint, until_caught_up)


# ---------------------------------------------------------------- hourly trips by event time


def area_hourly_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                       until_caught_up: bool = True):
    """Hourly trips and revenue per pickup area by start hour, exact repeats counted once.

    Records may arrive weeks after later ones, so no watermark is used and no
    record is ever dropped for lateness. Repeats are recognised by a 96-bit
    fingerprint of the whole row (two independent hashes), so the
    de-duplication state holds 12 bytes per distinct row rather than the row;
    for large streams configure the RocksDB state store provider so that it
    lives on local disk. The hourly state is bounded by areas times hours.
    """
    t = read_stream(spark, paths.source, files_per_batch)
    cols = [F.col(c) for c in t.columns]
    # Hashes skip nulls, so a null bitmap joins the inputs to tell (x, null) from (null, x).
    nulls = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    fingerprinted = t.withColumn("_fp_a", F.xxhash64(nulls, *cols)).withColumn("_fp_b", F.hash(nulls, *cols))
    distinct_rows = fingerprinted.dropDuplicates(["_fp_a", "_fp_b"])
    hourly = distinct_rows.groupBy(
        F.col("pickup_community_area").alias("pickup_area"),
        hour_floor(F.col("trip_start_timestamp")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.sum(cents(F.col("trip_total"))).cast("double").alias("revenue"))
    writer = hourly.writeStream.outputMode("update").foreachBatch(_keyed_upsert(paths.result))
    return _run(writer, paths.checkpoint, until_caught_up)


# ---------------------------------------------------------------- current readings


def pm10_latest_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                       until_caught_up: bool = True):
    """Each batch of readings and corrections merged into the readings table by monitor and hour."""
    r = read_stream(spark, paths.source, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        air.merge_readings(paths.result, batch, f"{batch_id:012d}")

    return _run(r.writeStream.foreachBatch(write), paths.checkpoint, until_caught_up)


# ---------------------------------------------------------------- quarantine


def trip_quarantine_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                           until_caught_up: bool = True):
    """Each batch split into clean rows and failing rows with the rules they break.

    Each batch's rows are committed under its batch id, so a replayed batch
    writes nothing.
    """
    t = read_stream(spark, paths.source, files_per_batch)
    clean_dir = paths.extra or os.path.join(paths.result + "_clean")

    def write(batch: DataFrame, batch_id: int) -> None:
        clean, bad = trips.split_checked_trips(batch)
        for rows, target in ((clean, clean_dir), (bad, paths.result)):
            write_committed(rows, target, f"{batch_id:012d}")

    return _run(t.writeStream.foreachBatch(write), paths.checkpoint, until_caught_up)


# ---------------------------------------------------------------- reading results


def read_latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed complete result of a stream."""
    return read_latest(spark, path)


def read_appended_results(spark: SparkSession, path: str) -> DataFrame:
    """Every committed batch output of a stream."""
    return read_all(spark, path)


def read_upserted_result(spark: SparkSession, path: str, *key: str) -> DataFrame:
    """The current row of each ``key`` in a stream's keyed result table."""
    return read_merged(spark, path, key, ["_batch"]).drop("_batch")


def _paths(spark: SparkSession, source: str, name: str) -> StreamPaths:
    from tessera.session import fresh_dir

    base = fresh_dir(spark, name)
    return StreamPaths(source, os.path.join(base, "checkpoint"), os.path.join(base, "result"), os.path.join(base, "clean"))


def run_stream_language_popularity(spark, d):
    from tessera.sources.tables import QUESTIONS, table_path

    p = _paths(spark, table_path(d, QUESTIONS), "stream-language-popularity")
    language_popularity_stream(spark, p)
    return read_latest_result(spark, p.result)


def run_stream_taxi_dollars_per_minute(spark, d):
    from tessera.sources.tables import TAXI_TRIPS, table_path

    p = _paths(spark, table_path(d, TAXI_TRIPS), "stream-dollars-per-minute")
    dollars_per_minute_stream(spark, p)
    return read_upserted_result(spark, p.result, "taxi_id").select("taxi_id", "dollars_per_minute")


def run_stream_area_hourly_trips(spark, d):
    from tessera.sources.tables import TAXI_TRIPS, table_path

    p = _paths(spark, table_path(d, TAXI_TRIPS), "stream-area-hourly")
    area_hourly_stream(spark, p)
    return read_upserted_result(spark, p.result, "pickup_area", "hour").select("pickup_area", "hour", "n_trips", "revenue")


def run_stream_pm10_latest(spark, d):
    from tessera.sources.tables import PM10_HOURLY, table_path

    p = _paths(spark, table_path(d, PM10_HOURLY), "stream-pm10-latest")
    pm10_latest_stream(spark, p)
    return air.read_merged_readings(spark, p.result).select(
        "state_code", "county_code", "site_num", "parameter_code", "poc", "date_gmt", "time_gmt",
        "sample_measurement", "date_of_last_change",
    )


def run_stream_trip_quarantine(spark, d):
    from tessera.sources.tables import TAXI_TRIPS, table_path

    p = _paths(spark, table_path(d, TAXI_TRIPS), "stream-trip-quarantine")
    trip_quarantine_stream(spark, p)
    return read_appended_results(spark, p.result).select("unique_key", "taxi_id", "failed_rules")
