"""Ranked search against a score of every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm.search import ImpactLists, ranked_search
from tests.llm.rows import ODD, documents, prose

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return _TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(texts, queries, k=10):
    counts = [Counter(terms(t)) for t in texts]
    holding = Counter(t for c in counts for t in c)
    n, total = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    found = []
    for item, text in queries:
        scores = []
        for doc, c in enumerate(counts):
            m = 25 + 75 * c.total() * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"most_terms": 20, "group_counts": 300}])
def test_ranking_equals_the_score_of_every_document(spark, limits):
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(40_000)]
    texts = [*ODD, *(" ".join(words[i : i + rng.randint(1, 200)]) for i in range(0, 40_000, 100))]
    texts += texts[50:60] * 3 + ["W1-w2_É é", "w1 " * 5000]
    queries = [(i, " ".join(words[i * 321 : i * 321 + size])) for i, size in enumerate([1, 2, 3, 5, 8, 20, 40, 90])]
    queries += [(20, "w1 w1 W1 w7"), (21, "unknown"), (22, ""), (23, None), (24, "É é"), (25, "word"), (26, texts[55])]
    items = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    got = ranked_search(documents(spark, texts), items, **limits).collect()
    assert sorted(map(tuple, got)) == expected(texts, queries)


def test_most_documents_are_left_unread():
    rng = np.random.default_rng(2)
    # Two terms in each of 100,000 documents, whose impacts fall off quickly.
    values = (1e6 * rng.random(200_000) ** 8).astype(np.int64) + 1
    lists = ImpactLists(np.arange(100_000), np.full(100_000, 2), np.tile([0, 1], 100_000), values, 2)
    looked_up = []
    whole = lists.values

    class Counted(np.ndarray):
        def __getitem__(self, at):
            looked_up.append(len(at))
            return np.asarray(whole)[at]

    lists.values = whole.view(Counted)
    none = np.zeros(0, dtype=np.int64)
    scores, ids = lists.search(np.array([0, 1]), np.array([1, 1]), 10, (none, none))
    sums = whole.reshape(-1, 2).sum(axis=1)
    assert scores.tolist() == sorted(sums.tolist(), reverse=True)[:10] and sums[ids].tolist() == scores.tolist()
    assert sum(looked_up) < 20_000


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, None), (3, "c c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "c"), (None, "b")], "item_id string, text string")
    ranks = defaultdict(list)
    for r in sorted(ranked_search(docs, items).collect(), key=lambda r: r.rank):
        ranks[r.item_id].append(r.doc_id)
    assert ranks == {"x": [3, 1, 1], None: [1, 1]}
    assert ranked_search(docs, items.where("false")).count() == 0
    assert ranked_search(docs.where("false"), items).count() == 0
