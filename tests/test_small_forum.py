"""Four made-up questions and their answers, with all counts and rankings worked out by hand."""

import pytest

from tessera.plans import posts
from tessera.sources.ingest import read_answers_jsonl, write_ingested

LANGUAGES = ["java", "python", "scala"]


@pytest.fixture(scope="module")
def questions(spark):
    return spark.createDataFrame([
        (501, "Sorting in Java", "<p>sort the list, sort it</p><code>list list list list sort</code>", "sorting"),
        (502, "Python or Java?", "<p>which one is faster</p><code>run time run</code>", "performance"),
        (503, "Regex in Python", "<p>match the line</p><pre><code>run match time match</code></pre>", "regex|python"),
        (504, "Lists of lists", "<p>list in a list</p>", "scala"),
    ], "id long, title string, body string, tags string")


@pytest.fixture(scope="module")
def answers(spark):
    return spark.createDataFrame([
        (9001, 501, 71, 8), (9002, 501, 72, 15), (9003, 502, 71, 4), (9004, 502, 73, 30), (9005, 503, 72, 6), (9006, 504, 73, -2),
    ], "id long, parent_id long, owner_user_id long, score long")


def test_language_popularity(questions):
    got = {r.language: r.n_questions for r in posts.language_popularity(questions, LANGUAGES).collect()}
    assert got == {"java": 2, "python": 2, "scala": 1}


def test_top_words_of_code_and_prose(spark, questions):
    stop = spark.createDataFrame([("the",)], "word string")
    found = {"code": [], "prose": []}
    for r in posts.top_words_code_vs_prose(questions, stop, 3).orderBy("section", "rank").collect():
        found[r.section].append((r.word, r.n))
    assert found == {"code": [("list", 4), ("run", 3), ("match", 2)], "prose": [("in", 3), ("list", 3), ("java", 2)]}


def test_top_experts(questions, answers):
    found = {}
    for r in posts.top_language_experts(questions, answers, LANGUAGES, 2).orderBy("language", "rank").collect():
        found.setdefault(r.language, []).append((r.user_id, r.total_score))
    assert found == {"java": [(73, 30), (72, 15)], "python": [(73, 30), (72, 6)], "scala": [(73, -2)]}


def test_frequent_words_without_and_with_words(spark, questions):
    stop = spark.createDataFrame([("list",)], "word string")
    assert posts.approx_top_code_words(questions.limit(0), stop).count() == 0
    got = {r.word: r.est_n for r in posts.approx_top_code_words(questions, stop, k=4).collect()}
    assert got == {"run": 3, "match": 2, "time": 2}


def test_ingestion_report_counts_input_lines(spark, tmp_path):
    source = tmp_path / "answers.json"
    source.write_text('{"id": "1", "parent_id": "2", "score": "3"}\n\n{"id": "1", "parent_id": "x", "score": "3"}\nbroken\n')
    report = write_ingested(read_answers_jsonl(spark, str(source)), str(tmp_path / "out"), "answers")
    assert (report.read, report.written, report.quarantined) == (3, 1, 2)
