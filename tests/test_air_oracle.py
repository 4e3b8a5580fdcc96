"""PM10 jobs against DuckDB statements of the same results."""

import pytest

from tessera.plans import air, air_sql
from tessera.sources.tables import PM10_HOURLY, read_table
from tests.oracle import assert_same

CASES = [
    ("pm10_radius_mean", air.run_pm10_radius_mean, air_sql.PM10_RADIUS_MEAN),
    ("pm10_radius_mean_compat", air.run_pm10_radius_mean_compat, air_sql.PM10_RADIUS_MEAN_COMPAT),
    ("pm10_radius_monthly", air.run_pm10_radius_monthly, air_sql.PM10_RADIUS_MONTHLY),
    ("within_radius", air.run_within_radius, air_sql.WITHIN_RADIUS),
    ("pm10_latest_readings", air.run_pm10_latest_readings, air_sql.PM10_LATEST_READINGS),
    ("pm10_site_monthly_means", air.run_pm10_site_monthly_means, air_sql.PM10_SITE_MONTHLY_MEANS),
    ("pm10_rolling_24h_mean", air.run_pm10_rolling_24h_mean, air_sql.PM10_ROLLING_24H_MEAN),
    ("pm10_daily_exceedances", air.run_pm10_daily_exceedances, air_sql.PM10_DAILY_EXCEEDANCES),
    ("pm10_state_yearly_trend", air.run_pm10_state_yearly_trend, air_sql.PM10_STATE_YEARLY_TREND),
    ("pm10_time_checks", air.run_pm10_time_checks, air_sql.PM10_TIME_CHECKS),
    ("pm10_nearest_sites", air.run_pm10_nearest_sites, air_sql.PM10_NEAREST_SITES),
    ("pm10_sites_within_radius", air.run_pm10_sites_within_radius, air_sql.PM10_SITES_WITHIN_RADIUS),
    ("pm10_site_coverage", air.run_pm10_site_coverage, air_sql.PM10_SITE_COVERAGE),
    ("pm10_hour_gap_fill", air.run_pm10_hour_gap_fill, air_sql.PM10_HOUR_GAP_FILL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


def test_radius_mean_selects_rows(spark, sf001):
    row = air.run_pm10_radius_mean(spark, sf001).collect()[0]
    assert row.n_readings > 0 and row.avg_pm10 is not None


def test_larger_radius_never_loses_rows(spark, sf001):
    r = read_table(spark, sf001, PM10_HOURLY)
    counts = [air.pm10_radius_mean(r, radius_miles=m).collect()[0].n_readings for m in (1, 5, 35, 200)]
    assert counts == sorted(counts) and counts[-1] > counts[0]


def test_radius_band_does_not_drop_rows(spark, sf001):
    r = read_table(spark, sf001, PM10_HOURLY)
    for miles in (0.5, 5, 35, 500):
        assert_same(
            air.within_radius(r, radius_miles=miles),
            air_sql.WITHIN_RADIUS.replace("<= 5.0", f"<= {float(miles)}"),
            sf001,
        )
