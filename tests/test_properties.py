"""Results do not depend on how the input is split: exact sums and total orders make them identical."""

from collections import Counter

import pytest

from tessera.plans import air, posts, trips
from tessera.sources.tables import ANSWERS, PM10_HOURLY, QUESTIONS, STOPWORDS, TAXI_TRIPS, read_table


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_posts_jobs_survive_repartitioning(spark, sf001, parts):
    q, a, s = (read_table(spark, sf001, t) for t in (QUESTIONS, ANSWERS, STOPWORDS))
    qs, as_ = q.repartition(parts), a.repartition(parts)
    assert _rows(posts.language_expert_ranking(qs, as_)) == _rows(posts.language_expert_ranking(q, a))
    assert _rows(posts.top_words_code_vs_prose(qs, s)) == _rows(posts.top_words_code_vs_prose(q, s))
    assert _rows(posts.user_answer_stats(as_)) == _rows(posts.user_answer_stats(a))


@pytest.mark.parametrize("parts", [1, 6, 11])
def test_trip_jobs_survive_repartitioning(spark, sf001, parts):
    t = read_table(spark, sf001, TAXI_TRIPS)
    ts = t.repartition(parts)
    for job in (trips.taxi_dollars_per_minute, trips.taxi_shifts, trips.taxi_idle_gaps, trips.taxi_company_stats,
                trips.taxi_routes, trips.taxis_matching_path):
        assert _rows(job(ts)) == _rows(job(t)), job.__name__


@pytest.mark.parametrize("parts", [1, 7])
def test_air_jobs_survive_repartitioning(spark, sf001, parts):
    r = read_table(spark, sf001, PM10_HOURLY)
    rs = r.repartition(parts)
    for job in (air.pm10_radius_mean, air.pm10_radius_monthly, air.pm10_latest_readings, air.pm10_time_checks):
        assert _rows(job(rs)) == _rows(job(r)), job.__name__
