"""The question search, topics, rate culprits and the air quality map, by hand and by brute force."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from tessera.plans import air, air_sql, discovery, discovery_sql, trips, trips_sql
from tessera.session import fresh_dir
from tests.oracle import assert_same

QUESTION = "id long, title string, body string, tags string"
TRIP = "taxi_id string, unique_key string, trip_total double, trip_seconds long"
STATE = "state_code string, county_code string, site_num string, parameter_code string, poc long, date_gmt date, time_gmt string"


def test_search(spark):
    rows = [
        (4, "Red fox", "red", "x"), (2, "red", "fox RED", "x"), (3, "blue", "sky x", "x"), (1, "no", "words here", "x"),
        (5, "red", None, "x"), (6, "red", "red", None), (7, "", "", ""),
    ]
    folder = fresh_dir(spark, "index")
    discovery.write_question_index(spark.createDataFrame(rows, QUESTION), folder)
    got = discovery.search_questions(spark, folder, ["fox red", "RED Fox fox", "fox red", "nothing", "", "sky"], k=2).collect()
    found = {(r.phrase, r.rank): (r.id, r.score) for r in got}
    # Five questions with 4, 4, 4, 4 and 0 words, so the mean is 3.2. "red" and "fox" are in two of them each.
    rarity, long = math.log(1 + 3.5 / 2.5), 1.2 * (0.25 + 0.75 * 4 / 3.2)
    both = round(rarity * 2.2 * (2 / (2 + long) + 1 / (1 + long)), 6)
    assert len(got) == 5 and {k: v[0] for k, v in found.items()} == {
        ("fox red", 1): 2, ("fox red", 2): 4, ("RED Fox fox", 1): 2, ("RED Fox fox", 2): 4, ("sky", 1): 3,
    }
    assert found["fox red", 1][1] == found["RED Fox fox", 2][1] == pytest.approx(both, abs=1e-6)


def test_search_without_questions(spark):
    folder = fresh_dir(spark, "index")
    discovery.write_question_index(spark.createDataFrame([], QUESTION), folder)
    assert discovery.search_questions(spark, folder).count() == 0


def test_topics_follow_separate_vocabularies(spark):
    rng = random.Random(3)
    fields = [[f"{name}{i}" for i in range(30)] for name in ("cook", "sail", "knit")]  # made-up words
    rows = [(i, " ".join(rng.choices(fields[i % 3], k=4)), "<p>the " + " ".join(rng.choices(fields[i % 3], k=30)) + "</p>", "t") for i in range(300)]
    rows += [(300, "the", "<code>cook1</code>", "t"), (301, None, "cook1", "t")]
    stop = spark.createDataFrame([("the",)], "word string")
    questions = spark.createDataFrame(rows, QUESTION)
    got = {r.id: r for r in discovery.question_topics(questions, stop, n_topics=3, max_share=0.4).collect()}
    assert len(got) == 301 and tuple(got[300])[1:] == (None,) * 4
    for first in range(3):
        assert len({got[i].topic for i in range(first, 300, 3)}) == 1 and got[first].topic_words.count(fields[first][0][:4]) == 5
    assert len({got[i].topic for i in range(3)}) == 3
    assert all(r.share > 0.8 and r.share == max(r.mix) and sum(r.mix) == pytest.approx(1) for i, r in got.items() if i < 300)
    assert [tuple(r) for r in discovery.question_topics(questions.where("id = 300"), stop).collect()] == [(300, None, None, None, None)]


def test_rate_culprits_are_the_fewest(spark):
    rng = random.Random(5)
    rows = [(f"t{rng.randrange(60)}", f"k{rng.randrange(4)}", rng.choice([-1.0, 0.0, 2.99, 3.01, 6.0, 9.5, 40.0]), rng.choice([0, 60, 61, 120, 600])) for _ in range(400)]
    rows += [("all", "k", 5.0, 0)] * 3 + [("even", "k", 3.0, 60), (None, "k", 9.0, 1), ("nan", "k", float("nan"), 1), ("inf", "k", float("inf"), 1), ("null", "k", None, 1)]
    got: dict[str, list] = {}
    for r in trips.taxi_rate_culprits(spark.createDataFrame(rows, TRIP)).orderBy("taxi_id", "rank").collect():
        got.setdefault(r.taxi_id, []).append(r)
    assert len(got["all"]) == 3 and not got.keys() & {"even", None, "nan", "inf", "null"}
    for taxi in {r[0] for r in rows[:400]}:
        own = [(round(t * 100) * 60 - 300 * s, k, t, s) for name, k, t, s in rows if name == taxi]
        own.sort(key=lambda r: (-r[0], r[1], -r[2]))
        found = [(r.unique_key, r.trip_total, r.trip_seconds) for r in got.get(taxi, [])]
        assert found == [r[1:] for r in own[: len(found)]] and [r["rank"] for r in got.get(taxi, [])] == list(range(1, len(found) + 1))
        assert sum(r[0] for r in own[len(found) :]) <= 0
        if 0 < len(found) and math.comb(len(own), len(found) - 1) < 20_000:
            assert all(sum(r[0] for r in own) > sum(r[0] for r in some) for some in combinations(own, len(found) - 1))
        assert all(r.excess == pytest.approx(r.trip_total - 3 * r.trip_seconds / 60) for r in got.get(taxi, []))


def sites(spark, *rows):
    """One reading of 2010 for each (latitude, longitude, value)."""
    day = dt.date(2010, 5, 1)
    full = [("06", "1", str(i), "81102", 1, day, "00:00", day, "00:00", lat, lon, value, day) for i, (lat, lon, value) in enumerate(rows)]
    return spark.createDataFrame(
        full, f"{STATE}, date_local date, time_local string, latitude double, longitude double, sample_measurement double, date_of_last_change date"
    )


def miles(lat, lon, lat0, lon0):
    lat, lon, lat0, lon0 = map(math.radians, (lat, lon, lat0, lon0))
    a = math.sin((lat - lat0) / 2) ** 2 + math.cos(lat) * math.cos(lat0) * math.sin((lon - lon0) / 2) ** 2
    return 6371000 / 1609.34 * 2 * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("step, radius", [(10.0, 1500.0), (7.0, 900.0), (30.0, 13_000.0)])
def test_map_equals_all_distances(spark, step, radius):
    # Both poles, both sides of the 180th meridian, sites on a point, and one place without coordinates.
    rows = [(90.0, 15.0, 5.0), (-88.0, 179.0, 9.0), (1.0, 179.5, 1.0), (2.0, -179.0, 4.0), (70.0, -140.0, 7.0), (70.0, -140.0, 8.0), (41.0, 0.0, -3.0)]
    want = {}
    for lat_no in range(-int(90 / step), int(90 / step) + 1):
        for lon_no in range(-int(180 / step), int(180 / step) + 1):
            near = [(miles(lat, lon, lat_no * step, lon_no * step), v) for lat, lon, v in rows]
            near = [(d, v) for d, v in near if d <= radius]
            on = [v for d, v in near if d < 1e-6]
            if near:
                mean = sum(on) / len(on) if on else sum(v / d**2 for d, v in near) / sum(1 / d**2 for d, _ in near)
                want[lat_no, lon_no] = (mean, len(near), min(near)[0])
    got = air.pm10_map(sites(spark, *rows, (None, 3.0, 2.0), (3.0, 3.0, None)), step, radius).collect()
    assert {(r.lat_no, r.lon_no) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        mean, n, nearest = want[r.lat_no, r.lon_no]
        assert r.year == 2010 and r.n_sites == n and r.avg_pm10 == pytest.approx(mean) and r.nearest_miles == pytest.approx(nearest, abs=1e-5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (discovery.run_question_search, discovery_sql.QUESTION_SEARCH), (trips.run_taxi_rate_culprits, trips_sql.TAXI_RATE_CULPRITS), (air.run_pm10_map, air_sql.PM10_MAP),
], ids=lambda c: getattr(c, "__name__", ""))
def test_matches_statement(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), sql, tables)
