"""Tag rules, suggested tags, experts, retention and word sequences on small made-up posts, with results worked out by hand."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tessera.plans import community, community_sql, posts, posts_sql, tags, tags_sql
from tests.oracle import assert_same

QUESTION = "id long, title string, body string, tags string, owner_user_id long"


def tagged(spark, *lists):
    return spark.createDataFrame([(t,) for t in lists], "tags string")


def test_rules_between_tags(spark):
    # Eight tagged questions; a repeated tag, blanks and empty parts change nothing.
    rows = ["x|y|z", "y | x", "x||y|x", "x", "z|x|y", "w", "w", "y", None, "", " | "]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in tags.tag_association_rules(tagged(spark, *rows), 0.25, 0.8).collect()}
    assert got == {
        ("x", "y"): (4, 4 / 5, (4 / 5) / (5 / 8)), ("y", "x"): (4, 4 / 5, (4 / 5) / (5 / 8)),
        ("z", "x"): (2, 1.0, 1.0 / (5 / 8)), ("z", "y"): (2, 1.0, 1.0 / (5 / 8)),
        ("x|z", "y"): (2, 1.0, 1.0 / (5 / 8)), ("y|z", "x"): (2, 1.0, 1.0 / (5 / 8)),
    }
    assert tags.tag_association_rules(tagged(spark, None, ""), 0.25, 0.8).count() == 0


def test_rules_equal_all_combinations(spark):
    rng = random.Random(4)
    sets = [sorted({f"t{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(1, 7))}) for _ in range(500)]
    counts = Counter(c for s in sets for k in range(1, len(s) + 1) for c in combinations(s, k))
    want = {}
    for items, n in counts.items():
        for b in items if len(items) > 1 and n / 500 >= 0.01 else ():
            a = tuple(t for t in items if t != b)
            if n / counts[a] >= 0.3:
                want["|".join(a), b] = n
    got = tags.tag_association_rules(tagged(spark, *map("|".join, sets)), 0.01, 0.3).collect()
    assert {(r.antecedent, r.consequent): r.n_questions for r in got} == want and len(got) == len(want)


def test_suggested_tags(spark):
    rows = [
        (1, "Red", "apple apple", "fruit", 1), (2, "green", "apple", "fruit|colour", 1), (3, "blue", "sky", "colour", 1), (4, "far", "sky", "a", 1),
        (5, "Apple", "unknown", None, 1), (6, "?", "!", "", 1), (7, None, "apple", None, 1), (8, "x", None, "fruit", 1),
    ]
    got = {(r.id, r.rank): (r.tag, r.score) for r in tags.suggest_tags(spark.createDataFrame(rows, QUESTION), k=2).collect()}
    # Six known words; "apple" occurs 3 times among 5 words of fruit, once among 4 of colour, never among 2 of a.
    fruit, colour = math.log(2 / 4) + math.log(4 / 11), math.log(2 / 4) + math.log(2 / 10)
    assert {k: v[0] for k, v in got.items()} == {(5, 1): "fruit", (5, 2): "colour", (6, 1): "colour", (6, 2): "fruit"}
    assert got[5, 1][1] == pytest.approx(fruit, abs=1e-6) and got[5, 2][1] == pytest.approx(colour, abs=1e-6)
    assert got[6, 1][1] == pytest.approx(math.log(0.5), abs=1e-6)
    untrained = spark.createDataFrame([(1, "a", "b", None, 1)], QUESTION)
    assert tags.suggest_tags(untrained).count() == 0


def test_tags_without_common_words_can_be_best(spark):
    # The long texts of "long" make every word unlikely for it, so the small tags win although they share no word with the question.
    rows = [(1, "w", "common " + "filler " * 500, "long", 1), (2, "s", "one", "small1", 1), (3, "s", "two", "small2", 1), (4, "common", "common common", None, 1)]
    got = tags.suggest_tags(spark.createDataFrame(rows, QUESTION), k=3).orderBy("rank").collect()
    assert [r.tag for r in got] == ["small1", "small2", "long"]


def test_experts_for_unanswered(spark):
    questions = spark.createDataFrame([
        (1, "java", "b", "t", None), (2, "python", "b", "t", None),  # answered
        (3, "java", "b", "t", None), (4, "Java and Python", "b", "t", 11), (5, "scala", "b", "t", None), (6, "none", "b", "t", None), (7, "java", None, "t", 1),
    ], QUESTION)
    answers = spark.createDataFrame(
        [(1, 1, 11, 5), (2, 1, 12, 5), (3, 1, 13, -1), (4, 2, 13, 9), (5, 2, 12, 1), (6, 2, None, 99)], "id long, parent_id long, owner_user_id long, score long"
    )
    got = sorted(map(tuple, community.experts_for_unanswered(questions, answers, k=2).collect()))
    assert got == [(3, 1, 11, 5), (3, 2, 12, 5), (4, 1, 13, 8), (4, 2, 12, 6)]


def test_retention(spark):
    days = [(1, "2015-12-31"), (1, "2015-12-01"), (1, "2016-01-01"), (1, "2016-12-05"), (2, "2015-12-07"), (3, "2016-01-31"), (None, "2015-11-01")]
    answers = spark.createDataFrame([(u, dt.datetime.fromisoformat(d)) for u, d in days], "owner_user_id long, creation_date timestamp_ntz")
    december, january = dt.date(2015, 12, 1), dt.date(2016, 1, 1)
    assert sorted(map(tuple, community.answerer_retention(answers).collect())) == [
        (december, 0, 2, 1.0), (december, 1, 1, 0.5), (december, 12, 1, 0.5), (january, 0, 1, 1.0),
    ]


def test_waiting_for_answers(spark):
    start = dt.datetime(2015, 1, 1)
    waits = {1: 1800, 2: 7200, 3: None, 4: 90_000, 5: -60}  # seconds to the first answer; the third question is never answered
    questions = spark.createDataFrame([(i, "java", "b", "t", start) for i in waits], "id long, title string, body string, tags string, creation_date timestamp_ntz")
    answers = [(i, start + dt.timedelta(seconds=s)) for i, s in waits.items() if s is not None] + [(1, start + dt.timedelta(seconds=9000)), (99, start + dt.timedelta(hours=5))]
    got = community.answer_wait_curves(questions, spark.createDataFrame(answers, "parent_id long, creation_date timestamp_ntz"), hours=(1, 2, 24, 30)).collect()
    assert sorted((r.hours, round(r.share_answered, 9), r.n_open) for r in got) == [(1, 0.4, 3), (2, 0.6, 2), (24, 0.6, 2), (30, 0.8, 0)]


def cores(pairs):
    """Users and their cores, by taking away whoever has the fewest links left."""
    near, found, core = {}, {}, 0
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    links = {u: len(n) for u, n in near.items()}
    while near:
        user = min(near, key=lambda u: len(near[u]))
        core = max(core, len(near[user]))
        found[user] = (links[user], core)
        for other in near.pop(user):
            near[other].discard(user)
    return found


def test_community_core(spark):
    rng = random.Random(2)
    # Four users who all answer each other, a chain, and a star; then random links.
    pairs = [(a, b) for a in range(4) for b in range(a)] + [(i, i + 1) for i in range(3, 20)] + [(50, i) for i in range(60, 90)]
    pairs += [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(400)]
    questions = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(pairs)] + [(9999, None)], "id long, owner_user_id long")
    answers = spark.createDataFrame([(i, b) for i, (_, b) in enumerate(pairs)] * 2 + [(9999, 1), (-5, 1), (0, None)], "parent_id long, owner_user_id long")
    got = {r.user_id: (r.n_links, r.core) for r in community.community_core(questions, answers).collect()}
    assert got == cores([p for p in pairs if p[0] != p[1]]) and got[0][1] == 3 and got[50] == (30, 1)
    assert community.community_core(questions.where("false"), answers).count() == 0


def test_word_sequences(spark):
    rows = [(1, "Go, go", "<p>go<code>x</code> go!</p> go", "t", 1), (2, "go", "go go", "t", 1), (3, "two", "words", "t", 1), (4, "go go", "go", None, 1)]
    questions = spark.createDataFrame(rows, QUESTION)
    assert sorted(map(tuple, posts.word_sequence_counts(questions).collect())) == [("go go go", 4, 2)]
    assert sorted(map(tuple, posts.word_sequence_counts(questions, 1).collect())) == [("go", 8, 2), ("two", 1, 1), ("words", 1, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (tags.run_suggest_tags, tags_sql.SUGGEST_TAGS), (community.run_experts_for_unanswered, community_sql.EXPERTS_FOR_UNANSWERED),
    (community.run_answer_wait_curves, community_sql.ANSWER_WAIT_CURVES), (community.run_answerer_retention, community_sql.ANSWERER_RETENTION), (posts.run_word_sequence_counts, posts_sql.WORD_SEQUENCE_COUNTS),
], ids=lambda c: getattr(c, "__name__", ""))
def test_matches_statement(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), sql, tables)
