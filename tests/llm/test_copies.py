"""Near copies against brute force over whole sets."""

import random

import pytest

from tessera.llm.copies import band_keys, min_max_values, near_copies, shingle_set
from tessera.llm.membership import likely_in
from tests.llm.rows import ODD, documents, prose


def components(texts, percent=85):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    found = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and a and 100 * len(a & b) >= percent * len(a | b)]
    for _ in texts:
        for i, j in links:
            found[i] = found[j] = min(found[i], found[j])
    return [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, found))]


def edited(base, edits, rng):
    words = list(base)
    for at in rng.sample(range(len(base)), edits):
        words[at] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_chars", [4_000_000, 1_500])
def test_components_equal_brute_force(spark, block_chars):
    rng = random.Random(3)
    bases = [prose(i, 150).split() for i in range(3)]
    near = [edited(bases[i % 3], edits, rng) for i, edits in enumerate([1, 2, 2, 3, 3, 4, 4, 5, 6, 9] * 6)]
    # A chain, whose ends have little in common.
    chain = [" ".join(f"w{i}" for i in range(5 * at, 5 * at + 100)) for at in range(8)]
    texts = [*ODD, *near, *chain[::2], *chain[1::2], " ".join(bases[0]).upper(), "a\x0bb", "A b", "a b", "\x00 \x00"]
    got = near_copies(documents(spark, texts), block_chars=block_chars).collect()
    assert sorted(got) == components(texts)


def test_exactly_at_the_limit(spark):
    # Five-word runs of 104 and of 89 words: 85 common ones among 100, then among 101.
    long = [f"w{i}" for i in range(104)]
    for extra, linked in (([], True), (["x"], False)):
        got = near_copies(documents(spark, [" ".join(long + extra), " ".join(long[:89])])).collect()
        assert [r.component_id for r in sorted(got)] == [0, 0 if linked else 1]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text, other = prose(5, 80), prose(6, 80)
    rows = [(4, text), (4, text), (4, other), (2, other + " end"), (None, text), (9, None), (9, text)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [
        (2, 2, True), (4, 2, False), (4, 2, False), (4, 2, False), (9, 2, False), (9, 9, True),
    ]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_copies(documents(spark, ["a"]).where("false")).count() == 0


def test_values_agree_as_often_as_sets_are_similar():
    words = [b"w%d" % i for i in range(1300)]
    a, b = shingle_set(b" ".join(words[:1000]), 1), shingle_set(b" ".join(words[300:]), 1)
    agreed = (min_max_values(a, 2000) == min_max_values(b, 2000)).mean()
    assert abs(agreed - 700 / 1300) < 0.04
    assert len(set(band_keys(min_max_values(a, 40), 20).tolist())) == 20


def test_the_filter_loses_no_partner(spark):
    rows, listed = spark.range(-5000, 5000).withColumnRenamed("id", "k"), spark.range(0, 5000, 100).withColumnRenamed("id", "k")
    kept = {r.k for r in likely_in(rows, listed, "k").collect()}
    assert set(range(0, 5000, 100)) <= kept and len(kept) < 1000
    assert likely_in(rows, listed.where("k < 0"), "k").count() == 0
