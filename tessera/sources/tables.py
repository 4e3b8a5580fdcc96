"""Parquet tables of the three data sets.

Readers select only the columns a job needs, so the scan's ReadSchema stays
narrow, and leave filters to the caller so they reach the Parquet reader as
pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_seconds

QUESTIONS = "questions"
ANSWERS = "answers"
STOPWORDS = "stopwords"
TAXI_TRIPS = "taxi_trips"
PM10_HOURLY = "pm10_hourly"

# Columns that identify one monitor and hour of the hourly PM10 table.
READING_KEY = ("state_code", "county_code", "site_num", "parameter_code", "poc", "date_gmt", "time_gmt")
SITE = ("state_code", "county_code", "site_num")
MONITOR = ("state_code", "county_code", "site_num", "poc")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One table of ``tables_dir``, restricted to ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def require_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with every listed column present (not null)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def kept_questions(questions: DataFrame) -> DataFrame:
    """Questions with id, title, body and tags all present."""
    return require_fields(questions, "id", "title", "body", "tags")


def trip_legs(trips: DataFrame) -> DataFrame:
    """Trips as legs: key, taxi, epoch-second times and integer areas; incomplete rows dropped."""
    return trips.where(
        F.col("unique_key").isNotNull()
        & F.col("taxi_id").isNotNull()
        & F.col("trip_start_timestamp").isNotNull()
        & F.col("trip_end_timestamp").isNotNull()
        & F.col("pickup_community_area").isNotNull()
        & F.col("dropoff_community_area").isNotNull()
    ).select(
        "unique_key",
        "taxi_id",
        epoch_seconds(F.col("trip_start_timestamp")).alias("pickup_ts"),
        epoch_seconds(F.col("trip_end_timestamp")).alias("dropoff_ts"),
        F.col("pickup_community_area").cast("int").alias("pickup_area"),
        F.col("dropoff_community_area").cast("int").alias("dropoff_area"),
    )
