"""Trip jobs against DuckDB statements of the same results, with default and other parameters."""

import pytest

from tessera.plans import trips, trips_sql
from tessera.sources.tables import TAXI_TRIPS, read_table
from tests.oracle import assert_same

CASES = [
    ("taxi_dollars_per_minute", trips.run_taxi_dollars_per_minute, trips_sql.TAXI_DOLLARS_PER_MINUTE),
    ("taxi_rate_stats", trips.run_taxi_rate_stats, trips_sql.TAXI_RATE_STATS),
    ("trips_in_area_window", trips.run_trips_in_area_window, trips_sql.TRIPS_IN_AREA_WINDOW),
    ("taxis_visiting_all_areas", trips.run_taxis_visiting_all_areas, trips_sql.TAXIS_VISITING_ALL_AREAS),
    ("taxi_routes", trips.run_taxi_routes, trips_sql.TAXI_ROUTES),
    ("taxi_routes_last_area", trips.run_taxi_routes_last_area, trips_sql.TAXI_ROUTES_LAST_AREA),
    ("taxis_matching_path", trips.run_taxis_matching_path, trips_sql.TAXIS_MATCHING_PATH),
    ("route_for_trip_keys", trips.run_route_for_trip_keys, trips_sql.ROUTE_FOR_TRIP_KEYS),
    ("trips_by_taxi", trips.run_trips_by_taxi, trips_sql.TRIPS_BY_TAXI),
    ("taxi_trips_latest", trips.run_taxi_trips_latest, trips_sql.TAXI_TRIPS_LATEST),
    ("taxi_area_flows", trips.run_taxi_area_flows, trips_sql.TAXI_AREA_FLOWS),
    ("taxi_hourly_demand", trips.run_taxi_hourly_demand, trips_sql.TAXI_HOURLY_DEMAND),
    ("taxi_company_stats", trips.run_taxi_company_stats, trips_sql.TAXI_COMPANY_STATS),
    ("taxi_payment_mix", trips.run_taxi_payment_mix, trips_sql.TAXI_PAYMENT_MIX),
    ("top_earning_taxis", trips.run_top_earning_taxis, trips_sql.TOP_EARNING_TAXIS),
    ("taxi_idle_gaps", trips.run_taxi_idle_gaps, trips_sql.TAXI_IDLE_GAPS),
    ("taxi_shifts", trips.run_taxi_shifts, trips_sql.TAXI_SHIFTS),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


# Busy areas and a whole day, so that paths, routes and orderings are exercised on many taxis.
DAY = ("2016-12-07 00:00:00", "2016-12-08 00:00:00")
LATER = ("2016-12-07 06:00:00", "2016-12-09 00:00:00")
PARAMS = [(8, (32, 28)), (32, (8,)), (76, ()), (8, (28, 32, 8))]


@pytest.mark.parametrize("start,via", PARAMS)
def test_path_jobs_with_other_parameters(spark, sf001, start, via):
    t = read_table(spark, sf001, TAXI_TRIPS)
    lo, hi = trips_sql._epoch(DAY[0]), trips_sql._epoch(DAY[1])
    n = assert_same(trips.taxis_visiting_all_areas(t, start, via, *DAY), trips_sql.taxis_visiting_all_areas(start, via, lo, hi), sf001)
    assert n > 0
    assert_same(trips.taxi_routes(t, start, via, *DAY), trips_sql.taxi_routes(start, via, lo, hi), sf001)
    assert_same(
        trips.taxi_routes(t, start, via, *DAY, legs="last_area"), trips_sql.taxi_routes(start, via, lo, hi, "last_area"), sf001
    )
    l1, l2 = trips_sql._epoch(LATER[0]), trips_sql._epoch(LATER[1])
    for end in (8, 32):
        assert_same(
            trips.taxis_matching_path(t, start, DAY, via, end, LATER),
            trips_sql.taxis_matching_path(start, (lo, hi), via, end, (l1, l2)),
            sf001,
        )


def test_via_order_and_repeats_do_not_matter(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    a = {r.taxi_id for r in trips.taxis_visiting_all_areas(t, 8, [32, 28], *DAY).collect()}
    b = {r.taxi_id for r in trips.taxis_visiting_all_areas(t, 8, [28, 32, 28], *DAY).collect()}
    assert a == b and a


@pytest.mark.parametrize("hours", [1, 0.5, 24])
def test_shifts_with_other_gaps(spark, sf001, hours):
    t = read_table(spark, sf001, TAXI_TRIPS)
    sql = trips_sql.TAXI_SHIFTS.replace("INTERVAL 6 HOUR", f"INTERVAL {int(hours * 3600)} SECOND")
    assert_same(trips.taxi_shifts(t, gap_hours=hours), sql, sf001)
