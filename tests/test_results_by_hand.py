"""Summary jobs on a few made-up rows whose results were worked out by hand."""

import datetime as dt
import os

import pytest

from tessera.plans import air, trips

TRIP = (
    "unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz, trip_seconds long, "
    "fare double, tips double, trip_total double, company string, pickup_community_area long, dropoff_community_area long"
)
READING = (
    "poc long, date_gmt date, time_gmt string, date_local date, time_local string, latitude double, longitude double, "
    "sample_measurement double, date_of_last_change date"
)
DAY = dt.date(2005, 6, 1)
NIGHT = dt.datetime(2016, 12, 7)


def at(hours: float) -> dt.datetime:
    return NIGHT + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def few_trips(spark):
    return spark.createDataFrame([
        ("k1", "t1", at(0), at(0.25), 900, 10.0, 2.0, 12.0, "A", 8, 3),
        ("k1", "t1", at(0), at(0.25), 900, 10.0, 3.0, 13.0, "A", 8, 3),
        ("k2", "t1", at(0.5), at(0.75), 900, 20.0, 0.0, 20.0, "A", 3, 5),
        ("k3", "t1", at(8), at(8.25), 600, 5.0, None, 5.0, "A", 5, 6),
        ("k4", "t2", at(0), at(0.25), 0, 6.0, 1.5, 7.5, None, 1, 2),
    ], TRIP)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_company_stats(few_trips):
    got = trips.taxi_company_stats(few_trips)
    assert rows(got.select("company", "n_taxis", "n_trips", "revenue", "tip_share", "dollars_per_minute")) == {
        ("A", 1, 3, 38.0, 0.1, 0.95), (None, 1, 1, 7.5, 0.25, 0.0),
    }


def test_idle_gaps(few_trips):
    got = trips.taxi_idle_gaps(few_trips).select("taxi_id", "n_gaps", "mean_gap_s", "min_gap_s", "max_gap_s", "n_overlaps")
    assert rows(got) == {("t1", 2, 13500.0, 900, 26100, 0)}


def test_shifts(few_trips):
    got = trips.taxi_shifts(few_trips).select("taxi_id", "shift_no", "shift_start", "shift_end", "n_trips", "revenue")
    assert rows(got) == {
        ("t1", 1, at(0), at(0.75), 2, 33.0), ("t1", 2, at(8), at(8.25), 1, 5.0), ("t2", 1, at(0), at(0.25), 1, 7.5),
    }


def test_reachability_follows_the_kept_version(spark, few_trips):
    # The trip from 3 to 5 is sent again with a larger total and a start on the day before.
    moved = spark.createDataFrame([("k2", "t1", at(-1), at(0.75), 900, 20.0, 1.0, 21.0, "A", 3, 5)], TRIP)
    reached = {r.area for r in trips.taxi_area_reachability(few_trips).collect()}
    assert reached - {8} == {3, 5, 6}
    assert {r.area for r in trips.taxi_area_reachability(few_trips.union(moved)).collect()} - {8} == {3}


def reading(hour, value, latitude=37.77, changed=DAY, poc=1, local=None):
    """A reading at so many UTC hours after midnight; local time equals UTC unless given."""
    day, clock = DAY + dt.timedelta(days=hour // 24), f"{hour % 24:02d}:00"
    return (poc, day, clock, day, local or clock, latitude, -122.43, value, changed)


def readings(spark, some):
    df = spark.createDataFrame(some, READING)
    return df.selectExpr("'06' state_code", "'075' county_code", "'0005' site_num", "'81102' parameter_code", "*")


def test_rolling_mean_covers_24_hours(spark):
    got = air.pm10_rolling_24h_mean(readings(spark, [reading(0, 10.0), reading(1, 20.0), reading(24, 40.0)]))
    assert rows(got.select("sample_measurement", "n_24h", "avg_24h")) == {(10.0, 1, 10.0), (20.0, 2, 15.0), (40.0, 2, 30.0)}


def test_gap_fill_follows_the_kept_version(spark):
    some = [reading(0, 10.0), reading(3, 40.0), reading(5, 70.0)]
    got = air.pm10_hour_gap_fill(readings(spark, some)).selectExpr("value", "filled")
    assert rows(got) == {(10.0, False), (20.0, True), (30.0, True), (40.0, False), (55.0, True), (70.0, False)}
    # A later version of the last hour lies outside the radius.
    moved = reading(5, 70.0, latitude=10.0, changed=DAY + dt.timedelta(days=30))
    got = air.pm10_hour_gap_fill(readings(spark, [*some, moved])).selectExpr("value", "filled")
    assert rows(got) == {(10.0, False), (20.0, True), (30.0, True), (40.0, False)}


def test_time_checks_and_quarantine(spark):
    table = readings(spark, [
        reading(8, 1.0, local="00:00"), reading(9, 1.0, local="01:00"), reading(10, 1.0, local="03:00"), reading(11, 1.0, local="3:00"),
        reading(8, 1.0, poc=2, local="00:00"), reading(9, 1.0, poc=2, local="02:00"),
        reading(8, 1.0, poc=3, local="25:00"),
    ])
    got = air.pm10_time_checks(table).select("poc", "n_rows", "n_malformed", "usual_offset", "n_other_offset")
    assert rows(got) == {(1, 4, 1, -8, 1), (2, 2, 0, -8, 1), (3, 1, 1, None, 0)}
    bad = air.pm10_time_quarantine(table).select("poc", "time_local", "problem")
    assert rows(bad) == {
        (1, "03:00", "other_offset"), (1, "3:00", "malformed_time"), (2, "02:00", "other_offset"), (3, "25:00", "malformed_time"),
    }


def test_checked_trips_are_split_by_their_rules(spark, few_trips, tmp_path):
    table = few_trips.selectExpr("*", "0D tolls", "0D extras")
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    trips.write_checked_trips(table, clean, bad)
    assert sorted(r.unique_key for r in spark.read.parquet(clean).collect()) == ["k1", "k1", "k2", "k3"]
    assert rows(spark.read.parquet(bad).select("unique_key", "failed_rules")) == {("k4", "zero_seconds")}


def test_a_seed_draws_the_same_rows_under_any_split(spark, sf001, tmp_path):
    folder = str(tmp_path / "trips")
    spark.read.parquet(os.path.join(sf001, "taxi_trips.parquet")).limit(20_000).repartition(7).write.parquet(folder)
    found, size = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("64k", "1g"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            table = spark.read.parquet(folder)
            found.append((table.rdd.getNumPartitions(), rows(trips.sampled_trip_stats(table, 0.1).select("pickup_area", "est_trips"))))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0][0] != found[1][0] and found[0][1] == found[1][1]
