"""Quality rules, language identification and toxicity on small invented texts."""

import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.llm.divergence import js_distances, language_references, quality_verdict, repeated_lines, repeated_words
from tessera.llm.language_id import identify, language_prototypes, run_language_id
from tessera.llm.toxicity import run_toxicity, toxicity_of, train
from tests.llm.rows import ODD, documents, prose


def test_repeats():
    assert repeated_words("a b c x a b c".split()) == 6
    assert repeated_words("a a a a".split()) == 4
    assert repeated_words("a b".split()) == 0
    rng = random.Random(5)
    for _ in range(200):
        words = rng.choices("abc", k=rng.randint(0, 12))
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        assert repeated_words(words) == len(hit)
    assert repeated_lines("x\n\nx\n \n \ny\nx ") == 1


def test_distance_is_between_zero_and_one():
    found = js_distances(np.array([1.0, 1, 0]), np.array([[2.0, 2, 0], [0, 0, 5]]))
    assert np.allclose(found, [0, 1])


def test_shouting_is_rejected_and_prose_kept(spark):
    plain = [prose(i, 200).replace(" ", " the ") for i in range(31)]
    texts = [*plain[:30], plain[30].upper().replace(" ", "!! "), *ODD]
    docs = documents(spark, texts, ["en"] * 31 + [None] * len(ODD))
    got = docs.select("doc_id", quality_verdict(language_references(docs))("text").alias("v")).select("doc_id", "v.*").toPandas()
    assert got.kept[:30].all() and not got.kept[30:].any()
    assert got.n_words[31] == 0 and got.base_failed[31:].all()


def test_common_words_are_counted_in_all_texts(spark):
    # "zz" has 0.402 percent of all words, but under 0.04 percent in the first text.
    texts = ["zz " * n + "aa " * (400_000 - n) for n in (156, 3060)]
    (found,) = language_references(documents(spark, texts, ["en"] * 2).coalesce(1), min_documents=2)
    assert found.common == ("aa", "zz") and found.words.tolist() == [800_000 - 3216, 3216, 0]


def test_odd_documents_with_a_language_of_their_own(spark):
    plain = [prose(i, 200).replace(" ", " the ") for i in range(30)]
    junk = plain[0].upper().replace(" ", "!! ")
    docs = documents(spark, [*plain, junk, " \n", junk, junk], ["en"] * 30 + ["zz", "blank", "en", None])
    got = docs.select("doc_id", quality_verdict(language_references(docs))("text")["kept"].alias("kept")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(30))


def test_quality_of_no_documents(spark):
    docs = documents(spark, ["a"]).where("false")
    assert docs.select(quality_verdict(language_references(docs))("text")).count() == 0


def test_quality_without_any_language(spark):
    docs = documents(spark, [prose(1, 80)], [None])
    assert language_references(docs) == []
    assert docs.select(quality_verdict([])("text")["kept"]).first()[0]


def test_languages_are_told_apart(spark):
    texts = [prose(i, 60, "abcde") for i in range(20)] + [prose(i, 60, "éfghi") for i in range(20)]
    prototypes = language_prototypes(documents(spark, texts, ["aa"] * 20 + ["bb"] * 20))
    new = [prose(77, 30, "abcde"), prose(78, 30, "éfghi"), None, "", "12 !!"]
    got = identify(documents(spark, new), prototypes).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in identify(documents(spark, new), {}).collect()] == ["und"] * 5


def test_rare_languages_are_learned_beside_frequent_ones(spark):
    texts = [prose(i, 20, "abcde") for i in range(400)] + [prose(400, 20, "éfghi")]
    assert list(language_prototypes(documents(spark, texts, ["aa"] * 400 + ["bb"]), max_documents=20)) == ["aa", "bb"]


def test_language_accuracy_on_held_out_documents(spark, sf001):
    truth = pd.read_parquet(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "lang"])
    got = run_language_id(spark, sf001).toPandas().merge(truth, on="doc_id")
    got = got[got.held_out]
    assert (got.lang == got.lang_pred).mean() > 0.97


def test_the_offending_sentence_is_found(spark):
    # Invented insults stand for toxic words.
    texts = [prose(i, 60) + (" You utter zorgblat." if i % 4 == 0 else "") for i in range(80)]
    model = train(documents(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int"))
    new = ["A calm start. What a Zorgblat you are! The end.", prose(500, 3000), None, ""]
    got = documents(spark, new).select("doc_id", toxicity_of(model)("text").alias("t")).orderBy("doc_id").collect()
    assert got[0].t.score >= 0.5 and [new[0][s.start : s.start + s.length].strip() for s in got[0].t.sentences] == ["What a Zorgblat you are!"]
    assert all(r.t.score < 0.5 and not r.t.sentences for r in got[1:])


def test_long_clean_texts_stay_clean(spark):
    # Invented insults stand for toxic words.
    texts = [prose(i, 60) + (" You utter zorgblat." if i % 4 == 0 else "") for i in range(80)]
    model = train(documents(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int"))
    assert model.document("A calm day. " * 20_000, 0.5)[0] < 0.01
    assert model.document("A calm day. " * 20_000 + "You zorgblat.", 0.5)[0] >= 0.5


def test_training_without_labels(spark):
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, toxic int")
    assert train(documents(spark, ["text"]), labels).weights == {}
    assert train(documents(spark, ["text"]).where("false"), labels).weights == {}


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = pd.read_parquet(os.path.join(sf001, "labels.parquet"), columns=["doc_id", "toxic"])
    got = run_toxicity(spark, sf001).where(F.col("held_out")).toPandas().merge(labels, on="doc_id")
    assert got[got.toxic == 0].predicted.mean() < 0.03 and got[got.toxic == 1].predicted.mean() > 0.5
