"""Results do not depend on the session time zone: the tables hold zone-less UTC wall-clock times."""

import pytest

from tessera.plans import air, air_sql, posts, posts_sql, trips, trips_sql
from tests.oracle import assert_same

CASES = [
    (trips.run_trips_in_area_window, trips_sql.TRIPS_IN_AREA_WINDOW),
    (trips.run_taxi_routes, trips_sql.TAXI_ROUTES),
    (trips.run_taxis_matching_path, trips_sql.TAXIS_MATCHING_PATH),
    (trips.run_taxi_hourly_demand, trips_sql.TAXI_HOURLY_DEMAND),
    (trips.run_taxi_payment_mix, trips_sql.TAXI_PAYMENT_MIX),
    (trips.run_taxi_idle_gaps, trips_sql.TAXI_IDLE_GAPS),
    (trips.run_taxi_shifts, trips_sql.TAXI_SHIFTS),
    (posts.run_question_answer_summary, posts_sql.QUESTION_ANSWER_SUMMARY),
    (posts.run_language_popularity_by_year, posts_sql.LANGUAGE_POPULARITY_BY_YEAR),
    (air.run_pm10_rolling_24h_mean, air_sql.PM10_ROLLING_24H_MEAN),
    (air.run_pm10_time_checks, air_sql.PM10_TIME_CHECKS),
    (air.run_pm10_hour_gap_fill, air_sql.PM10_HOUR_GAP_FILL),
]


@pytest.fixture()
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["America/Chicago", "Asia/Kolkata"], indirect=True)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_in_other_zones(spark, sf001, zone, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("zone", ["America/Chicago"], indirect=True)
def test_reachability_in_other_zone(spark, sf001, zone):
    got = {tuple(r) for r in trips.run_taxi_area_reachability(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {tuple(r) for r in trips.run_taxi_area_reachability(spark, sf001).collect()}
    assert got == want
