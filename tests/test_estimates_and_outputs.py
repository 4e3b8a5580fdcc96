"""Approximate jobs within their allowances, the radius application, and the text sink."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.apps import pm10_radius
from tessera.plans import air, posts
from tessera.sources.tables import ANSWERS, PM10_HOURLY, QUESTIONS, STOPWORDS, read_table, table_path


def test_site_percentiles_within_rank_allowance(spark, sf001):
    r = read_table(spark, sf001, PM10_HOURLY)
    groups = defaultdict(list)
    for row in r.where(F.col("sample_measurement").isNotNull() & ~F.isnan("sample_measurement")).select(
        "state_code", "county_code", "site_num", F.year("date_local").alias("y"), "sample_measurement"
    ).collect():
        groups[(row[0], row[1], row[2], row[3])].append(row[4])
    got = air.approx_pm10_site_percentiles(r).collect()
    assert len(got) == len(groups)
    for g in got:
        values = sorted(groups[(g.state_code, g.county_code, g.site_num, g.year)])
        n = len(values)
        assert g.n_readings == n
        for p, v in ((0.5, g.p50), (0.98, g.p98)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_answerers_close_and_exact_when_small(spark, sf001):
    q, a = read_table(spark, sf001, QUESTIONS), read_table(spark, sf001, ANSWERS)
    exact = {r.language: r.n for r in posts.answers_with_languages(q, a).groupBy("language").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    got = {r.language: r.approx_users for r in posts.approx_distinct_answerers(q, a).collect()}
    assert got.keys() == exact.keys()
    for lang, n in exact.items():
        assert got[lang] == n if n < 100 else abs(got[lang] - n) <= 0.05 * n


@pytest.mark.parametrize("k,e,splits", [(50, 0.0001, 1), (20, 0.002, 8), (10, 0.01, 5), (5, 0.05, 3)])
def test_top_code_words_meet_allowance(spark, sf001, k, e, splits):
    q, s = read_table(spark, sf001, QUESTIONS).repartition(splits), read_table(spark, sf001, STOPWORDS)
    counts = {r.word: r.n for r in posts.code_word_counts(q, s).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_n for r in posts.approx_top_code_words(q, s, k, e).collect()}
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
    assert len(got) <= k
    assert all(w in got for w, n in counts.items() if n > total / k + e * total)
    assert all(counts[w] >= total / k - e * total or w in dict(top) for w in got)
    assert all(0 <= counts[w] - got[w] <= e * total for w in got)


def test_radius_application_arguments(spark, sf001, capsys):
    assert pm10_radius.main(["only", "two"], spark) == 2
    assert pm10_radius.main([table_path(sf001, PM10_HOURLY), "x", "1", "5", "2005", "2008"], spark) == 2
    assert pm10_radius.main([table_path(sf001, PM10_HOURLY), "37.773972", "-122.43129", "5", "2005", "2008.5"], spark) == 2
    assert "usage" in capsys.readouterr().err
    args = [table_path(sf001, PM10_HOURLY), "37.773972", "-122.43129", "5", "2005", "2008"]
    assert pm10_radius.main(args, spark) == 0
    out = capsys.readouterr().out.strip()
    want = air.pm10_radius_mean(read_table(spark, sf001, PM10_HOURLY)).first().avg_pm10
    assert out == f"The average pm10 hourly measurement within the range from 2005 to 2008 is {want}."


def test_counts_text_round_trip_and_refuses_full_folder(spark, sf001):
    q = read_table(spark, sf001, QUESTIONS)
    folder = os.path.join(tempfile.mkdtemp(prefix="counts-"), "out")
    posts.write_language_counts_text(q, folder)
    lines = {r.value for r in spark.read.text(folder).collect()}
    want = {f"({r.language},{r.n_questions})" for r in posts.language_popularity(q).collect()}
    assert lines == want
    with pytest.raises(FileExistsError):
        posts.write_language_counts_text(q, folder)
