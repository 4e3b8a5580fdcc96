"""Runs of repeated words against a search by the definition."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.rows import ODD, documents, prose


def by_definition(words, repeats=4, least_length=6):
    """Every stretch with a period that cannot be made longer, and the smallest period of it."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(least_length, repeats * q):
                found.setdefault((start, length), q)
            start = end + 1
    return sorted((*key, q) for key, q in found.items())


@pytest.mark.parametrize("repeats, least_length", [(4, 6), (3, 2), (3, 9), (5, 20)])
def test_runs_of_random_words(repeats, least_length):
    rng = random.Random(repeats)
    for letters in (1, 2, 3, 4) * 60:
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = words[at : at + rng.randint(1, 7)] * rng.randint(2, 9)
        assert find_runs(np.array(words, dtype=np.int64), repeats, least_length) == by_definition(words, repeats, least_length)


def test_long_runs_take_little_time():
    words = np.concatenate([np.zeros(200_000, dtype=np.int64), np.arange(1, 30_001), np.tile(np.arange(1, 5001), 40)])
    assert find_runs(words) == [(0, 200_000, 1), (230_000, 200_000, 5000)]


def test_documents(spark):
    rng = random.Random(8)
    texts = [*ODD, "x y " * 4, "a b a b a b a", "Go go Go go go go go go go.", "é é " * 7, "\x1c\x0b" * 9]
    for i in range(40):
        words = prose(i, 100).split()
        at = rng.randrange(90)
        texts.append("\n ".join(words[:at] + words[at : at + rng.randint(1, 9)] * rng.randint(1, 7) + words[at:]))
    found = periodic_runs(documents(spark, texts), batch_bytes=3000)
    rows = {r.doc_id: r for r in found.collect()}
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = by_definition(words)
        dropped = {w for start, length, q in runs for w in range(start + q, start + length)}
        collapsed = b" ".join(w for at, w in enumerate(words) if at not in dropped)
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].collapsed.encode() == collapsed
        lead = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        milli = 1000 * lead[1] // lead[2] if runs else None
        assert tuple(digests[i]) == (i, len(runs), *lead, milli, sha256(lines.encode()).hexdigest(), sha256(collapsed).hexdigest())


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 9), (None, "a " * 9), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.runs), r.collapsed) for r in periodic_runs(docs).collect() if r.doc_id is None) == [(None, 1, "a")] * 2
    assert run_digests(periodic_runs(docs.where("false"))).count() == 0
