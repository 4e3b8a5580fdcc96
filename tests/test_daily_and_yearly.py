"""Daily trip lists, yearly radius means, exact means of fractional readings, and text inputs of the radius application."""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from tessera.apps.pm10_radius import parse_args, radius_report
from tessera.plans import air, trips
from tessera.sources.tables import read_table


def test_daily_lists_join_to_whole_histories(spark, sf001):
    t = read_table(spark, sf001, "taxi_trips")
    whole = {r.taxi_id: r.legs for r in trips.trips_by_taxi(t).collect()}
    joined = {}
    for r in trips.taxi_trips_by_day(t).orderBy("taxi_id", "day").collect():
        assert r.n_legs == len(r.legs)
        assert {dt.datetime.fromtimestamp(leg.pickup_ts, dt.UTC).date() for leg in r.legs} == {r.day}
        joined.setdefault(r.taxi_id, []).extend(r.legs)
    assert joined == whole


def test_yearly_means_cover_the_single_mean(spark, sf001):
    readings = read_table(spark, sf001, "pm10_hourly")
    years = air.pm10_radius_yearly(readings).collect()
    assert sum(r.n_readings for r in years) == air.pm10_radius_mean(readings).first().n_readings
    for r in years:
        one = air.pm10_radius_mean(readings, year_start=r.year, year_end=r.year).first()
        assert (one.avg_pm10, one.n_readings) == (r.avg_pm10, r.n_readings)


def test_a_mean_of_exactly_the_threshold_does_not_exceed_it(spark, sf001):
    one = read_table(spark, sf001, "pm10_hourly").where("latitude is not null and sample_measurement is not null").limit(1)
    # 18 made-up hourly values whose mean is exactly 150.
    hours = [(f"{h:02d}:00", 150.1 if h % 3 else 149.8) for h in range(18)]
    rows = spark.createDataFrame(hours, "t string, v double")
    day = one.drop("time_gmt", "time_local", "sample_measurement").crossJoin(
        rows.select(F.col("t").alias("time_gmt"), F.col("t").alias("time_local"), F.col("v").alias("sample_measurement"))
    )
    got = air.pm10_daily_exceedances(day).first()
    assert (got.n_valid_days, got.n_exceed_days) == (1, 0)


def test_the_application_reads_text_of_any_name(spark, sf001, tmp_path):
    table = os.path.join(sf001, "pm10_hourly.parquet")
    place = ["37.773972", "-122.43129", "5", "2005", "2008"]
    want = radius_report(spark, parse_args([table, *place])).first()
    folder = str(tmp_path / "pm10")
    spark.read.parquet(table).coalesce(2).write.option("header", True).csv(folder)
    part = next(os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.startswith("part"))
    assert radius_report(spark, parse_args([folder, *place])).first() == want
    packed = str(tmp_path / "one.csv.gz")
    with open(part, "rb") as source, gzip.open(packed, "wb") as out:
        out.write(source.read())
    assert radius_report(spark, parse_args([packed, *place])).first() == radius_report(spark, parse_args([part, *place])).first()
    assert parse_args(["x", "nan", "0", "5", "2005", "2008"]) is None
