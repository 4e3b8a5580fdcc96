"""Taxi moves, demand forecasts, site comparisons and the air quality index on small made-up rows, worked out by hand."""

import datetime as dt

import pytest

from tessera.plans import air, air_sql, trips, trips_sql
from tests.oracle import assert_same


def trip_table(spark, *rows):
    """Trips from (taxi, start, end, pickup area, dropoff area), all of January 2020 unless the times say otherwise."""
    full = [(f"k{i}", taxi, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e), a, b, 5.0, 1.0) for i, (taxi, s, e, a, b) in enumerate(rows)]
    return spark.createDataFrame(
        full, "unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz, "
        "pickup_community_area long, dropoff_community_area long, trip_total double, tips double",
    )


def test_repositioning(spark):
    table = trip_table(
        spark,
        ("a", "2020-01-01 08:00", "2020-01-01 08:30", 1, 2), ("a", "2020-01-01 08:40", "2020-01-01 09:00", 2, None),  # from 2 to 2 after 600 s
        ("a", "2020-01-01 09:10", "2020-01-01 10:00", 3, 2), ("a", "2020-01-01 16:00", "2020-01-01 17:00", 4, 4),  # from 2 to 4 after exactly 6 h
        ("a", "2020-01-01 23:01", "2020-01-01 23:30", 4, 4),  # too late
        ("b", "2020-01-01 08:00", "2020-01-01 09:00", 9, 2), ("b", "2020-01-01 08:45", "2020-01-01 09:00", 4, 1),  # overlaps: from 2 to 4 after 0 s
    )
    got = sorted(map(tuple, trips.taxi_repositioning(table).collect()))
    assert got == [(2, 2, 1, pytest.approx(1 / 3), 600.0), (2, 4, 2, pytest.approx(2 / 3), 10800.0)]


def test_forecast(spark):
    # The last day is Friday the 31st. Area 1 had trips on two of the last four Saturdays at 5, one of them twice.
    table = trip_table(
        spark, ("a", "2020-01-25 05:10", "2020-01-25 05:20", 1, 2), ("b", "2020-01-25 05:50", "2020-01-25 05:55", 1, 2),
        ("a", "2020-01-04 05:00", "2020-01-04 05:20", 1, 2), ("a", "2020-01-03 05:00", "2020-01-03 05:20", 1, 2),  # the Friday is five weeks old
        ("a", "2020-01-31 23:30", "2020-01-31 23:50", 7, 2), ("a", "2020-02-09 01:00", "2020-02-09 02:00", None, 2),
    )
    got = {(r.pickup_area, r.hour): r.expected_trips for r in trips.taxi_demand_forecast(table, days=9).collect()}
    assert len(got) == 2 * 9 * 24 and min(got)[1] == dt.datetime(2020, 2, 1) and max(got)[1] == dt.datetime(2020, 2, 9, 23)
    assert {k: v for k, v in got.items() if v} == {
        (1, dt.datetime(2020, 2, 1, 5)): 0.75, (1, dt.datetime(2020, 2, 8, 5)): 0.75, (7, dt.datetime(2020, 2, 7, 23)): 0.25,
    }
    assert trips.taxi_demand_forecast(table.where("pickup_community_area is null")).count() == 0


def test_fleet_use(spark):
    table = trip_table(
        spark, ("a", "2020-01-01 08:00", "2020-01-01 08:30", 1, 2), ("a", "2020-01-01 08:15", "2020-01-01 08:30", 1, 2), ("a", "2020-01-01 08:45", "2020-01-01 09:00", 1, 2),
        ("b", "2020-01-01 08:20", "2020-01-01 08:31", None, 2), ("c", "2020-01-01 08:00", "2020-01-01 08:00", 1, 2), ("d", "2020-01-01 08:00", "2020-01-01 07:00", 1, 2),
    )
    got = [(r.moment.strftime("%H:%M"), r.n_on_duty, r.n_occupied, r.share_occupied) for r in trips.taxi_fleet_use(table).orderBy("moment").collect()]
    assert got == [("08:00", 1, 1, 1.0), ("08:15", 1, 1, 1.0), ("08:30", 2, 1, 0.5), ("08:45", 1, 1, 1.0)]


def readings(spark, *rows):
    """Readings from (county, site, monitor, hour, value) of one day."""
    day = dt.date(2010, 5, 1)
    full = [
        ("06", county, site, "81102", poc, day, f"{hour:02}:00", day, f"{hour:02}:00", None if site == "9" else 37.0, -122.0 - int(site), value, day)
        for county, site, poc, hour, value in rows
    ]
    return spark.createDataFrame(
        full, "state_code string, county_code string, site_num string, parameter_code string, poc long, date_gmt date, time_gmt string, "
        "date_local date, time_local string, latitude double, longitude double, sample_measurement double, date_of_last_change date",
    )


def test_site_correlation(spark):
    table = readings(
        spark, *[("1", "1", 1, h, float(h)) for h in range(4)], *[("1", "2", 1, h, 10.0 - 2 * h) for h in range(1, 5)],
        ("1", "2", 2, 1, 4.0),  # with the other monitor's 8 the site has 6 in this hour
        ("1", "9", 1, 1, 5.0), ("1", "9", 1, 2, 5.0), ("1", "3", 1, 3, 1.0), ("1", "4", 1, 20, 1.0), ("1", "3", 1, 1, None), ("1", "3", 1, 2, float("nan")),
    )
    got = {(r.site_a[-1], r.site_b[-1]): r for r in air.pm10_site_correlation(table).collect()}
    assert set(got) == {("1", "2"), ("1", "9"), ("2", "9"), ("1", "3"), ("2", "3")}
    both = got["1", "2"]
    # Values 1, 2, 3 against 6, 6, 4.
    assert (both.n_hours, both.site_a) == (3, "06-1-1") and both.correlation == pytest.approx(-(3**0.5) / 2) and both.mean_difference == pytest.approx(-10 / 3)
    assert both.distance_miles == pytest.approx(55.18, abs=0.05)
    assert [got[p].correlation for p in (("1", "9"), ("2", "9"), ("1", "3"))] == [None] * 3
    assert got["1", "9"].distance_miles is None and got["1", "3"].n_hours == 1


def test_site_correlation_broadcasts_no_hours(spark, tmp_path, capsys):
    # Only a table in files has a size that Spark could take for small.
    readings(spark, *[("1", site, 1, h, float(h)) for site in "12" for h in range(4)]).write.parquet(str(tmp_path / "readings"))
    air.pm10_site_correlation(spark.read.parquet(str(tmp_path / "readings"))).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [date_gmt" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_air_quality_index(spark):
    values = {-3.0: 0, 0.0: 0, 54.0: 50, 55.0: 51, 154.0: 100, 155.0: 101, 200.0: 123, 254.0: 150, 255.0: 151, 354.0: 200, 355.0: 201, 424.0: 300, 425.0: 301, 604.0: 500, 605.0: 500}
    table = readings(spark, *[(str(i), "1", 1, 0, v) for i, v in enumerate(values)])
    assert {int(r.county_code): r.aqi for r in air.pm10_county_daily_aqi(table).collect()} == dict(enumerate(values.values()))


def test_the_worst_site_sets_the_county_index(spark):
    # Site 2 has a mean of 54.5, which is cut to 54 and equals site 3.
    table = readings(spark, ("1", "3", 1, 0, 54.0), ("1", "2", 1, 0, 54.0), ("1", "2", 2, 1, 55.0), ("1", "1", 1, 0, 10.0), ("2", "1", 1, 0, None))
    assert [tuple(r) for r in air.pm10_county_daily_aqi(table).collect()] == [("06", "1", dt.date(2010, 5, 1), 50, "2", 3)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (air.run_pm10_site_correlation, air_sql.PM10_SITE_CORRELATION), (air.run_pm10_county_daily_aqi, air_sql.PM10_COUNTY_DAILY_AQI),
    (trips.run_taxi_demand_forecast, trips_sql.TAXI_DEMAND_FORECAST), (trips.run_taxi_repositioning, trips_sql.TAXI_REPOSITIONING),
    (trips.run_taxi_fleet_use, trips_sql.TAXI_FLEET_USE),
], ids=lambda c: getattr(c, "__name__", ""))
def test_matches_statement(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), sql, tables)
