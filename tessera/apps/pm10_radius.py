"""Mean hourly PM10 within a radius of a point over a range of years, as a submitted application.

Usage: python -m tessera.apps.pm10_radius <data> <latitude> <longitude> <radius_miles> <year_start> <year_end>

``data`` is a Parquet table of hourly readings, or a folder or file of CSV
exports with a header (names ending in ``.csv``). Bad arguments print the
usage line and exit with status 2 before any data is read.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.air import pm10_radius_mean, radius_sentence
from tessera.sources.commits import list_names

USAGE = "usage: pm10_radius <data> <latitude> <longitude> <radius_miles> <year_start> <year_end>"


@dataclass(frozen=True)
class RadiusArgs:
    data: str
    latitude: float
    longitude: float
    radius_miles: float
    year_start: int
    year_end: int


def parse_args(argv: list[str]) -> RadiusArgs | None:
    """The six arguments, typed; None when their number or any value is wrong."""
    if len(argv) != 6:
        return None
    try:
        args = RadiusArgs(argv[0], float(argv[1]), float(argv[2]), float(argv[3]), int(argv[4]), int(argv[5]))
    except ValueError:
        return None
    return args if all(map(math.isfinite, (args.latitude, args.longitude, args.radius_miles))) else None


def load_readings(spark: SparkSession, data: str) -> DataFrame:
    """Readings from Parquet, or from text files of any name: a file, a folder or a pattern, also compressed."""
    names = [data.rstrip("/")] + ([] if set(data) & set("*?[{") else list_names(spark, data))
    if any(name.endswith(".parquet") for name in names):
        return spark.read.parquet(data)
    from tessera.sources.ingest import read_pm10_csv

    return read_pm10_csv(spark, data).readings


def radius_report(spark: SparkSession, args: RadiusArgs) -> DataFrame:
    """One row holding the report sentence for the given arguments."""
    readings = load_readings(spark, args.data)
    mean = pm10_radius_mean(readings, args.latitude, args.longitude, args.radius_miles, args.year_start, args.year_end)
    return radius_sentence(mean, args.year_start, args.year_end)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args is None:
        print(USAGE, file=sys.stderr)
        return 2
    if spark is None:
        # Under spark-submit the cluster manager supplies the master; run directly it is local.
        spark = SparkSession.builder.appName("pm10_radius").getOrCreate()
    print(radius_report(spark, args).first().sentence)
    return 0


if __name__ == "__main__":
    sys.exit(main())
