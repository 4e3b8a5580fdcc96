"""Decontamination, URL rules and near duplicates against brute force."""

import random
import re
from collections import Counter
from inspect import signature
from math import comb
from time import monotonic

import numpy as np

from corpus_pipeline import keep_one_of_each_class
from tessera.llm.decontamination import with_benchmark_hits
from tessera.llm.meetings import connected
from tessera.llm.near_duplicates import _Texts, fewest_agreements, similar_documents
from tessera.llm.url_rules import SITE_RULES, judge_urls, rules_table
from tests.llm.rows import ODD, documents, prose

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits(spark):
    items = [prose(1, 30), prose(1, 30), prose(2, 12), "only three words", "", None, prose(3, 10), "Éa b"]
    benchmark = spark.createDataFrame([(i if i != 6 else None, t, "x") for i, t in enumerate(items)], "item_id long, text string, words string")
    texts = [
        *ODD, prose(50, 40) + " " + items[0] + prose(51, 9), "(" + " ".join(words(items[2])[1:11]).upper() + ")", " ".join(words(items[2])[3:]),
        "now only THREE words, only three words", items[6], "éa b", "Éa-b. Éa b", prose(50, 300),
    ]
    got = with_benchmark_hits(documents(spark, texts), benchmark, "hits").orderBy("doc_id").collect()
    assert len(got) == len(texts) and got[0].word == "w"
    for row in got:
        mine, hit, found = words(row.text), set(), set()
        for i, item in enumerate(items):
            theirs = words(item)
            for a in range(max(1, len(theirs) - 9) if theirs else 0):
                window = theirs[a : a + 10]
                for at in range(len(mine) - len(window) + 1):
                    if mine[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(i)} - {"6"}
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == (len(mine), len(hit), sorted(found))


def test_no_benchmark_and_no_documents(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits.n_hit for r in with_benchmark_hits(documents(spark, ["a b"]), empty, "hits").collect()] == [0]
    assert with_benchmark_hits(documents(spark, ["a b"]).where("false"), empty, "hits").count() == 0


def test_url_rules(spark):
    hosts = ["org", "example.org", "www.Example.ORG", "notexample.org", "example.org.com", "a.b.com", "com", "x.net", "", "com.", "a,b.org"]
    paths = ["", "/", "/es/1", "/es", "/en/12?q=/es/", "/fr/x", "/de/", "/de#top", "/ES/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "http://a.org/es/?u=http://com/de/", "x\n://com/fr/"] * 3
    rows = [(i, u, None) for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, stack string"), rules_table(spark, SITE_RULES)).collect()
    assert Counter(r.page_id for r in got) == Counter(range(len(urls)))
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [(len(h + p), h + p, v) for h, p, v in SITE_RULES if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, best[1], best[2])


def test_no_urls_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/es/"), (2, None)], "page_id long, url string")
    rules = rules_table(spark, SITE_RULES)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules.where("false"), default="block").collect()] == [(None, "block")] * 2


def test_many_rules_and_a_common_host(spark):
    rng = random.Random(6)
    hosts = [".".join(rng.choice("abcd") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rules = {(rng.choice(hosts), "/" + "x" * rng.randint(0, 3)): rng.choice(["allow", "block"]) for _ in range(120)}
    urls = [(i, f"http://{rng.choice(hosts) if i % 3 else 'a.b'}/{'x' * rng.randint(0, 4)}") for i in range(900)]
    table = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), table).collect():
        fits = [(len(h + p), h, p) for h, p in rules if ("." + r.host).endswith("." + h) and r.path.startswith(p)]
        best = max(fits, default=None, key=lambda f: f[0])
        assert (r.rule is None) == (best is None) and (best is None or len(r.rule) == best[0])
        assert r.verdict in {rules[f[1:]] for f in fits if f[0] == best[0]} if fits else r.verdict == "allow"


def test_similar_documents(spark):
    rng = random.Random(9)
    base = prose(1, 120).split()
    near = []
    for edits in [1, 1, 2, 3, 5, 8, 12] * 4:
        copy = list(base)
        for at in rng.sample(range(len(base)), edits):
            copy[at] = f"edit{rng.random()}"
        near.append(" ".join(copy))
    texts = [*ODD, *near, " ".join(base).upper(), " ".join(base), *(prose(i, 60) for i in range(20, 30))]
    sets = []
    for t in texts:
        w = re.findall(r"[^\W_]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
    classes = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            classes[i] = classes[j] = min(classes[i], classes[j])
    # Tiny blocks make every bucket meet in pairs of blocks, and leave some blocks empty.
    for size in (4_000_000, 2_000, 50):
        got = similar_documents(documents(spark, texts), block_chars=size, counted=True).collect()
        assert {r.doc_id: r.class_id for r in got} == dict(enumerate(classes))
        assert {r.doc_id: r.n_links for r in got} == {i: sum(a == i for a, _ in links) for i in range(len(texts))}
        # All pairs shown are links, and together they connect every class.
        pairs = [(r.doc_id, other) for r in got for other in r.linked_to]
        assert set(pairs) <= links
        shown = list(range(len(texts)))
        for _ in texts:
            for i, j in pairs:
                shown[i] = shown[j] = min(shown[i], shown[j])
        assert shown == classes


def test_pairs_exactly_at_the_threshold_are_linked():
    # Fourteen of 25 runs are shared, and 0.56 * 25 is a little more than 14 in floating-point numbers.
    shared = [f"s{i}" for i in range(18)]
    texts = [" ".join([*shared, *(f"{side}{i}" for i in range(n))]) for side, n in (("a", 5), ("b", 6))]
    members = [(i, i, 0, t.encode()) for i, t in enumerate(texts)]
    assert list(_Texts(members, 0.56, 1e-15, 120).links()) == [(0, 1)]


def test_bands_miss_no_pair_at_the_threshold():
    defaults = {name: p.default for name, p in signature(similar_documents).parameters.items()}
    assert (1 - 0.8 ** defaults["rows"]) ** defaults["bands"] < 1e-12


def test_many_near_copies_take_little_time():
    base = prose(4, 150).split()
    texts = [" ".join([*base[: i % 150], f"edit{i}", *base[i % 150 :]]) for i in range(10_000)]
    members = [(i, i, 0, t.encode()) for i, t in enumerate(texts)]
    began = monotonic()
    links = list(_Texts(members, 0.8, 1e-8, 80).links())
    assert len(links) == 9_999 and monotonic() - began < 30


def test_ids_that_repeat_with_other_white_space(spark):
    rows = []
    for pair in (0, 1):
        text = prose(90 + pair, 200)
        for i, t in ((2 * pair + 1, text), (2 * pair + 2, text + " end")):
            rows += [(i, t), (i, t.replace(" ", "  ")), (i, t)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == sorted((i, 1 if i < 3 else 3) for i, _ in rows)


def test_pruning_loses_far_fewer_pairs_than_the_bands():
    stay, left, done = fewest_agreements(80, 0.8, signature(similar_documents).parameters["tolerance"].default), np.ones(1), 0
    for m, fewest in stay:
        k = m - done
        left = np.convolve(left, [comb(k, i) * 0.8**i * 0.2 ** (k - i) for i in range(k + 1)])
        left[:fewest], done = 0, m
    assert 1 - left.sum() < (1 - 0.8**4) ** 20 / 100


def test_one_row_of_each_class_is_kept(spark):
    one, two = prose(70, 60), prose(71, 60)
    rows = [(1, one), (1, one), (2, one + " end"), (None, one), (None, two), (None, two), (3, prose(72, 60)), (3, prose(73, 60))]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, number int")
    got = keep_one_of_each_class(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted([(*rows[i], 5) for i in (0, 4, 6, 7)], key=str)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(similar_documents(docs).collect(), key=str) == sorted([(None, None, []), (1, 1, []), (None, None, [])], key=str)
    assert similar_documents(docs.where("false")).count() == 0


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (5, 5)]
    got = connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.root for r in got} == {**{i: 1 for i in range(2, 41)}, 101: 100}
