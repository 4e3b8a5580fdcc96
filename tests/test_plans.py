"""Physical plans: no Python row evaluation, no cartesian products, filters and limits where they belong."""

import os

import pytest

from tessera.plans import air, posts, trips


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _runners():
    for module in (posts, trips, air):
        for name in sorted(dir(module)):
            if name.startswith("run_"):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", getattr(module, name)


RUNNERS = list(_runners())


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name,runner", RUNNERS, ids=[r[0] for r in RUNNERS])
def test_no_python_rows_or_cartesian_products(spark, smallest, name, runner):
    plan = _plan(runner(spark, smallest))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_radius_filters_reach_the_scan(spark, smallest):
    plan = _plan(air.run_pm10_radius_mean(spark, smallest))
    assert "GreaterThanOrEqual(date_local" in plan and "GreaterThanOrEqual(latitude" in plan
    assert "ReadSchema: struct<latitude:double,longitude:double,date_local:date,sample_measurement:double>" in plan


def test_window_filters_reach_the_scan(spark, smallest):
    plan = _plan(trips.run_taxis_visiting_all_areas(spark, smallest))
    assert "GreaterThanOrEqual(trip_start_timestamp" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, smallest):
    plan = _plan(posts.run_top_language_experts(spark, smallest))
    assert plan.count("WindowGroupLimit") == 2


def test_counts_aggregate_before_the_shuffle(spark, smallest):
    plan = _plan(trips.run_taxi_dollars_per_minute(spark, smallest))
    assert "partial_sum" in plan


def test_current_trips_read_only_needed_columns(spark, smallest):
    plan = _plan(trips.run_taxi_hourly_demand(spark, smallest))
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {
        "unique_key", "trip_start_timestamp", "pickup_community_area", "trip_total", "tips",
    }


def test_path_matching_reads_from_the_start_window_on(spark, smallest):
    plan = _plan(trips.run_taxis_matching_path(spark, smallest))
    scans = plan.count("PushedFilters")
    assert scans and plan.count("GreaterThanOrEqual(trip_start_timestamp") == scans
    assert "LeftOuter" not in plan


def test_time_checks_read_the_table_once(spark, smallest):
    assert _plan(air.run_pm10_time_checks(spark, smallest)).count("FileScan") == 1
