"""Graph, model, check and estimate jobs against brute-force computations on small inputs."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import trips
from tessera.sources.tables import TAXI_TRIPS, read_table
from tests.oracle import assert_same

DAY0 = dt.datetime(2016, 12, 7)


def _pagerank_by_power_iteration(edges: dict[tuple[int, int], float], damping=0.85, tol=1e-10):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    out = {}
    for (u, _), w in edges.items():
        out[u] = out.get(u, 0.0) + w
    s = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - damping) / n)
        dangling = sum(s[idx[u]] for u in nodes if u not in out)
        new += damping * dangling / n
        for (u, v), w in edges.items():
            new[idx[v]] += damping * s[idx[u]] * w / out[u]
        if np.max(np.abs(new - s)) <= tol:
            return dict(zip(nodes, new))
        s = new


def test_area_rank_matches_power_iteration(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    got = trips.taxi_area_rank(t).collect()
    edges = {}
    for r in trips.taxi_trips_latest(t).where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
    ).collect():
        k = (r.pickup_community_area, r.dropoff_community_area)
        edges[k] = edges.get(k, 0.0) + 1
    want = _pagerank_by_power_iteration(edges)
    assert {r.area for r in got} == set(want)
    assert abs(sum(r.score for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r.score - want[r.area]) < 1e-9
    ranks = sorted(got, key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1))
    assert all((a.score, -a.area) >= (b.score, -b.area) for a, b in zip(ranks, ranks[1:]))


def test_pagerank_with_dangling_nodes(spark):
    from tessera.operators.graph import pagerank

    # A made-up graph with a node (4) that has no out-edges and a self-loop.
    e = {(1, 2): 2.0, (2, 3): 1.0, (3, 1): 1.0, (3, 4): 3.0, (1, 1): 1.0}
    df = spark.createDataFrame([(u, v, w) for (u, v), w in e.items()], "src bigint, dst bigint, w double")
    want = _pagerank_by_power_iteration(e)
    got = {r.node: r.score for r in pagerank(df).collect()}
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def _reach_by_rounds(rows, start, t1, t2):
    legs = [(r.pickup_community_area, r.dropoff_community_area, r.trip_start_timestamp, r.trip_end_timestamp) for r in rows
            if r.pickup_community_area is not None and r.dropoff_community_area is not None
            and r.trip_start_timestamp >= t1 and r.trip_end_timestamp <= t2 and r.trip_end_timestamp >= r.trip_start_timestamp]
    best = {start: (0, t1)}
    frontier = {start: t1}
    hops = 0
    arrival = {start: t1}
    while True:
        hops += 1
        improved = {}
        for pu, do, s, e in legs:
            if pu in arrival and s >= arrival[pu] and (do not in arrival or e < arrival[do]) and (do not in improved or e < improved[do]):
                improved[do] = e
        if not improved:
            break
        for a, e in improved.items():
            if a not in best:
                best[a] = (hops, e)
            arrival[a] = min(arrival.get(a, e), e)
    del frontier
    return {a: (best[a][0], arrival[a]) for a in best}


def test_reachability_matches_rounds(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    got = {r.area: (r.min_hops, r.earliest_arrival) for r in trips.taxi_area_reachability(t).collect()}
    rows = trips.taxi_trips_latest(t).collect()
    want = _reach_by_rounds(rows, 8, DAY0, DAY0 + dt.timedelta(days=1))
    assert got == want and len(got) > 1


def test_fare_model_matches_lstsq(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    got = {r.term: r.value for r in trips.trip_total_model(t).collect()}
    rows = [r for r in trips.taxi_trips_latest(t).collect()
            if r.trip_total is not None and r.trip_miles is not None and r.trip_seconds is not None and 0 < r.trip_total < 1000]
    x = np.array([[1.0, r.trip_miles, r.trip_seconds / 60.0] for r in rows])
    y = np.array([r.trip_total for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    rmse = math.sqrt(np.mean((x @ coef - y) ** 2))
    assert got["n"] == len(rows)
    for name, value in zip(("intercept", "miles", "minutes"), coef):
        assert abs(got[name] - value) < 1e-6 * max(1, abs(value))
    assert abs(got["rmse"] - rmse) < 1e-6


def test_trip_checks_match_statement(spark, sf001):
    from tessera.plans import trips_sql

    assert_same(trips.taxi_trip_checks(read_table(spark, sf001, TAXI_TRIPS)), trips_sql.TAXI_TRIP_CHECKS, sf001)


def test_rate_quantiles_within_rank_error(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    rates = sorted(r.dollars_per_minute for r in trips.taxi_dollars_per_minute(t).collect())
    n = len(rates)
    for r in trips.approx_taxi_rate_quantiles(t).collect():
        assert r.value in rates
        lo, hi = math.floor((r.p - 0.001) * n), math.ceil((r.p + 0.001) * n)
        ranks = [i + 1 for i, v in enumerate(rates) if v == r.value]
        assert any(lo <= k <= hi for k in ranks)


def test_sampled_stats_are_reproducible_and_close(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS)
    a = sorted(map(tuple, trips.sampled_trip_stats(t, 0.5, seed=7).collect()), key=repr)
    b = sorted(map(tuple, trips.sampled_trip_stats(t, 0.5, seed=7).collect()), key=repr)
    assert a == b
    exact = {r[0]: r[1] for r in t.groupBy("pickup_community_area").count().collect()}
    big = [row for row in a if exact.get(row[0], 0) >= 1000]
    assert big and all(abs(row[1] - exact[row[0]]) / exact[row[0]] < 0.1 for row in big)


def test_rate_quantiles_without_taxis(spark, sf001):
    t = read_table(spark, sf001, TAXI_TRIPS).limit(0)
    rows = trips.approx_taxi_rate_quantiles(t, [0.5, 0.9]).collect()
    assert [(r.p, r.value) for r in rows] == [(0.5, None), (0.9, None)]


def test_reachability_on_odd_rows(spark, odd):
    t = read_table(spark, odd, TAXI_TRIPS)
    got = {r.area: (r.min_hops, r.earliest_arrival) for r in trips.taxi_area_reachability(t).collect()}
    want = _reach_by_rounds(trips.taxi_trips_latest(t).collect(), 8, DAY0, DAY0 + dt.timedelta(days=1))
    assert got == want
