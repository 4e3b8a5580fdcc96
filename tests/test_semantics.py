"""Edge cases of the job definitions on small rows built here (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.geo import haversine_miles
from tessera.functions.numeric import float_truncate2, truncated_mean2
from tessera.plans import air, posts, trips

QUESTION_SCHEMA = "id bigint, title string, body string, tags string, owner_user_id bigint, creation_date timestamp_ntz, score bigint, view_count bigint"
TRIP_SCHEMA = (
    "unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz, "
    "trip_seconds bigint, trip_miles double, pickup_community_area bigint, dropoff_community_area bigint, fare double, "
    "tips double, tolls double, extras double, trip_total double, payment_type string, company string, "
    "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
)
T0 = dt.datetime(2016, 12, 1)


def _questions(spark, rows):
    return spark.createDataFrame(
        [(i, title, body, tags, 1, T0, 0, 1) for i, title, body, tags in rows], QUESTION_SCHEMA
    )


@pytest.mark.parametrize("text,code,clean,compat,draft", [
    ("tip <code>zip</code> end", ["zip"], ["tip", "end"], ["tip", "end"], ["tip", "end"]),
    ("tip <pre><code>zip</code></pre> end", ["zip"], ["tip", "end"], ["tip", "zip", "end"],
     ["tip", "pre", "code", "zip", "code", "pre", "end"]),
    ("left<br>right", [], ["left", "right"], ["leftright"], ["left", "br", "right"]),
    ("x < y <code>zip</code> end", ["zip"], ["x", "y", "end"], ["x", "zip", "end"], ["x", "y", "end"]),
    ("tip <code>zip", [], ["tip", "zip"], ["tip", "zip"], ["tip", "code", "zip"]),
    ('tip <code class="k">zip</code>', [], ["tip", "zip"], ["tip", "zip"], ["tip", "code", "class", "k", "zip", "code"]),
])
def test_code_and_prose_modes(spark, text, code, clean, compat, draft):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        T.words(T.code_text(F.col("t"))).alias("code"),
        T.words(T.prose_text(F.col("t"), "clean")).alias("clean"),
        T.words(T.prose_text(F.col("t"), "compat")).alias("compat"),
        T.words(T.prose_text(F.col("t"), "draft")).alias("draft"),
    ).first()
    assert (row.code, row.clean, row.compat, row.draft) == (code, clean, compat, draft)


def test_language_tokens(spark):
    q = _questions(spark, [
        (1, "C# and Objective-C", "<p>c++11 and scala+ déc</p>", "misc"),
        (2, "PYTHON python Python's", "<CODE>java</CODE>", "x"),
        (3, "javascript only", "nothing", "web"),
        (4, None, "python", "python"),
        (5, "c++ twice c++", "<a href='http://x/java'>link</a>", "c++|c++"),
    ])
    got = {(r.id, r.language) for r in posts.term_mentions(q).collect()}
    assert got == {(1, "c"), (2, "python"), (2, "java"), (5, "c++"), (5, "java")}
    counts = {r.language: r.n_questions for r in posts.language_popularity(q).collect()}
    assert counts == {"c": 1, "python": 1, "java": 2, "c++": 1}
    assert posts.language_popularity(q, ["c#", "go"]).count() == 0


def test_code_words_use_stop_words_after_trimming(spark):
    q = _questions(spark, [(1, "T", "a <code>If x = y; IF z</code> b <CODE>it's 42</CODE>", "t")])
    stop = spark.createDataFrame([(" if",), ("",), ("X\r",), ('y"',)], "word string")
    got = {r.word: r.n for r in posts.code_word_counts(q, stop).collect()}
    assert got == {"y": 1, "z": 1, "it's": 1, "42": 1}


def test_top_words_ties_and_empty_sections(spark):
    q = _questions(spark, [(1, "b a", "a b c", "t")])
    stop = spark.createDataFrame([("zzz",)], "word string")
    rows = [tuple(r) for r in posts.top_words_code_vs_prose(q, stop, k=2).orderBy("section", "rank").collect()]
    assert rows == [("prose", 1, "a", 2), ("prose", 2, "b", 2)]


def test_experts_ties_negative_and_orphans(spark):
    q = _questions(spark, [(1, "scala", "x", "t"), (2, "scala java", "y", "t")])
    a = spark.createDataFrame(
        [(10, 1, 7, -3, T0), (11, 1, 8, 2, T0), (12, 2, 7, 5, T0), (13, 9, 7, 100, T0), (14, 2, None, 50, T0),
         (11, 1, 8, 2, T0)],
        "id bigint, parent_id bigint, owner_user_id bigint, score bigint, creation_date timestamp_ntz",
    )
    ranking = [tuple(r) for r in posts.language_expert_ranking(q, a).orderBy("language", "rank").collect()]
    assert ranking == [("java", 1, 7, 5), ("scala", 1, 8, 4), ("scala", 2, 7, 2)]
    top = [tuple(r) for r in posts.top_language_experts(q, a, k=1).orderBy("language").collect()]
    assert top == [("java", 1, 7, 5), ("scala", 1, 8, 4)]


def test_distance_and_truncation(spark):
    lat0, lon0 = 37.773972, -122.43129
    df = spark.createDataFrame([(37.773972,), (37.783972,), (38.773972,), (44.057157,)], "lat double")
    rows = df.select(
        haversine_miles(F.col("lat"), F.lit(lon0), lat0, lon0).alias("deg"),
        haversine_miles(F.col("lat"), F.lit(lon0), lat0, lon0, "radians").alias("rad"),
    ).collect()
    assert [round(r.deg, 3) for r in rows] == [0.0, 0.691, 69.093, 434.127]
    assert [round(r.rad, 3) for r in rows] == [0.0, 39.588, 3958.766, 0.001]
    vals = spark.createDataFrame([(Decimal("14.0"), 1), (Decimal("0.29"), 1), (Decimal("-1.239"), 1), (Decimal("0"), 0)],
                                 "total decimal(38,10), n bigint")
    got = [r[0] for r in vals.select(truncated_mean2("total", "n")).collect()]
    assert got == [Decimal("14.00"), Decimal("0.29"), Decimal("-1.23"), None]
    assert spark.range(1).select(float_truncate2(F.lit(14.0))).first()[0] == pytest.approx(13.99)


def _trip(key, taxi, start, end, pu, do, total, seconds):
    epoch = dt.datetime(1970, 1, 1)
    return (key, taxi, epoch + dt.timedelta(seconds=start), epoch + dt.timedelta(seconds=end), seconds, 1.0, pu, do, total, 0.0, None, 0.0, total, "Cash", None,
            None, None, None, None)


@pytest.fixture()
def small_trips(spark):
    rows = [
        _trip("a1", "A", 100, 160, 8, 1, 4.00, 60),
        _trip("a2", "A", 200, 380, 3, 2, 4.00, 180),
        _trip("b1", "B", 100, 160, 3, 1, 3.00, 60),
        _trip("b2", "B", 200, 260, 8, 2, 5.00, 60),
        _trip("c1", "C", 300, 300, 8, 8, 9.00, 0),
        _trip("d1", "D", 0, 600, 8, 3, 20.00, 600),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_rates_and_statistics(spark, small_trips):
    rates = {r.taxi_id: r.dollars_per_minute for r in trips.taxi_dollars_per_minute(small_trips).collect()}
    assert rates == {"A": 2.0, "B": 4.0, "C": 0.0, "D": 2.0}
    s = trips.taxi_rate_stats(small_trips).first()
    assert (s.n_taxis, s.min_rate, s.max_rate, s.mean_rate) == (4, 0.0, 4.0, 2.0)
    assert s.stddev_rate == pytest.approx(1.632993, abs=1e-6)
    empty = trips.taxi_rate_stats(small_trips.limit(0)).first()
    assert empty.n_taxis == 0 and empty.mean_rate is None and empty.stddev_rate is None
    one = trips.taxi_rate_stats(small_trips.where("taxi_id = 'A'")).first()
    assert one.n_taxis == 1 and one.stddev_rate is None


def test_path_constraints(spark, small_trips):
    taxis = {r.taxi_id for r in trips.taxis_visiting_all_areas(small_trips, 8, [3], 100, 400).collect()}
    assert taxis == {"A", "B"}
    legs = trips.taxi_routes(small_trips, 8, [3], 100, 400).orderBy("taxi_id", "seq").collect()
    assert [(r.taxi_id, r.seq, r.pickup_ts) for r in legs] == [("A", 1, 100), ("A", 2, 200), ("B", 1, 100), ("B", 2, 200)]
    last = trips.taxi_routes(small_trips, 8, [3], 100, 400, legs="last_area").collect()
    assert sorted((r.taxi_id, r.pickup_ts) for r in last) == [("A", 200), ("B", 100)]
    path = {r.taxi_id for r in trips.taxis_matching_path(small_trips, 8, (100, 400), [3], 2, (100, 400)).collect()}
    assert path == {"A"}


def test_route_stops_and_repeats(spark, small_trips):
    doubled = small_trips.unionByName(small_trips.where("unique_key = 'a1'"))
    stops = trips.route_for_trip_keys(doubled, ["a2", "a1", "zz"]).orderBy("seq").collect()
    assert [(r.seq, r.area, r.ts) for r in stops] == [(1, 8, 100), (2, 1, 160), (3, 3, 200), (4, 2, 380)]
    hist = trips.trips_by_taxi(doubled).where("taxi_id = 'A'").first()
    assert hist.n_legs == 3 and [l.unique_key for l in hist.legs] == ["a1", "a1", "a2"]


def test_matching_path_uses_each_visit_once(spark):
    # Made-up trips: one taxi with a single trip 8 -> 8 and its exact repeat.
    rows = [_trip("k", "T", 100, 200, 8, 8, 1.0, 100), _trip("k", "T", 100, 200, 8, 8, 1.0, 100)]
    t = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert trips.taxis_matching_path(t, 8, (0, 1000), [8, 8], 8, (0, 1000)).count() == 1
    assert trips.taxis_matching_path(t, 8, (0, 1000), [8, 8, 8], 8, (0, 1000)).count() == 0
    single = t.limit(1)
    assert trips.taxis_matching_path(single, 8, (0, 1000), [8], 8, (0, 1000)).count() == 0
    assert trips.taxis_matching_path(single, 8, (0, 1000), [], 8, (0, 1000)).count() == 1


def test_latest_trip_versions(spark, small_trips):
    resent = small_trips.where("unique_key = 'a1'").withColumn("trip_total", F.lit(None).cast("double"))
    richer = small_trips.where("unique_key = 'a1'").withColumn("tips", F.lit(2.0))
    t = small_trips.unionByName(resent).unionByName(richer).unionByName(small_trips.where("unique_key = 'b1'"))
    latest = {r.unique_key: (r.tips, r.n_versions) for r in trips.taxi_trips_latest(t).collect()}
    assert latest["a1"] == (2.0, 3) and latest["b1"] == (0.0, 2) and latest["c1"] == (0.0, 1)


def test_radius_mean_with_no_rows_and_bad_coordinates(spark):
    schema = "latitude double, longitude double, date_local date, sample_measurement double"
    rows = [(37.773972, -122.43129, dt.date(2006, 1, 1), 14.0), (float("nan"), -122.43129, dt.date(2006, 1, 1), 99.0),
            (None, -122.43129, dt.date(2006, 1, 1), 99.0), (37.773972, -122.43129, dt.date(2009, 1, 1), 99.0),
            (37.773972, -122.43129, dt.date(2006, 1, 1), None)]
    r = spark.createDataFrame(rows, schema)
    got = air.pm10_radius_mean(r).first()
    assert (got.avg_pm10, got.n_readings) == (Decimal("14.00"), 1)
    none = air.pm10_radius_mean(r, year_start=1990, year_end=1991).first()
    assert (none.avg_pm10, none.n_readings) == (None, 0)
    compat = air.pm10_radius_mean_compat(r, year_start=1990, year_end=1991).first()
    assert (compat.avg_pm10, compat.n_readings) == (0.0, 0)
    empty_mean = air.pm10_radius_mean(r, year_start=1990, year_end=1991)
    sentence = air.radius_sentence(empty_mean, 1990, 1991).first().sentence
    assert sentence == "The average pm10 hourly measurement within the range from 1990 to 1991 is no readings."
    assert air.radius_sentence(air.pm10_radius_mean(r), 2005, 2008).first().sentence.endswith(" is 14.00.")


def test_tag_counts_trim_and_repeats(spark):
    q = _questions(spark, [(1, "t", "b", " python |python|| Pandas "), (2, "t", "b", None), (3, None, "b", "python")])
    assert {r.tag: r.n_questions for r in posts.tag_counts(q).collect()} == {"python": 2, "Pandas": 1}


def test_stopword_checks(spark):
    s = spark.createDataFrame([("the",), ("the",), (" nor",), ("",), ("With",), ('don"',), ("should\r",)], "word string")
    got = {r.raw: (r.normalized, r.problem, r.n_lines) for r in posts.stopword_list_checks(s).collect()}
    assert got == {
        "the": ("the", "ok", 2), " nor": ("nor", "changed", 1), "": ("", "empty", 1), "With": ("with", "changed", 1),
        'don"': ('don"', "not_a_word", 1), "should\r": ("should", "changed", 1),
    }


def test_matching_path_counts_copies(spark):
    # Made-up trips: one trip 8 -> 8 delivered three times, so its visits are p p p d d d.
    rows = [_trip("k", "T", 100, 200, 8, 8, 1.0, 100)] * 3
    t = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert trips.taxis_matching_path(t, 8, (0, 1000), [8] * 4, 8, (0, 1000)).count() == 1
    assert trips.taxis_matching_path(t, 8, (0, 1000), [8] * 5, 8, (0, 1000)).count() == 0
    # Made-up second trip into area 3 after the copies: p p p d d d, then p(8) d(3).
    more = t.unionByName(spark.createDataFrame([_trip("m", "T", 300, 400, 8, 3, 1.0, 100)], TRIP_SCHEMA))
    assert trips.taxis_matching_path(more, 8, (0, 1000), [8] * 6, 3, (0, 1000)).count() == 1
    assert trips.taxis_matching_path(more, 8, (0, 1000), [8] * 7, 3, (0, 1000)).count() == 0


def test_routes_number_every_copy(spark, small_trips):
    copies = small_trips.unionByName(small_trips.where("unique_key = 'c1'")).unionByName(small_trips.where("unique_key = 'c1'"))
    legs = trips.taxi_routes(copies, 8, [], 0, 1000, legs="last_area").where("taxi_id = 'C'").orderBy("seq").collect()
    assert [r.seq for r in legs] == [1, 2, 3]
