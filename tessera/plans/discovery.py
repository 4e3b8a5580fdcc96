"""Jobs that find questions by their words: a search engine over a written index, and topics."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.ranking import top_k_within
from tessera.plans.posts import drop_stopwords
from tessera.session import checkpointed, fresh_dir
from tessera.sources.tables import QUESTIONS, STOPWORDS, kept_questions, read_table

PHRASES = ("sort a list by key", "null pointer exception", "read a large file in c++")


# ---------------------------------------------------------------- search


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{T.TERM_CHARS}]+"), 0)


def write_question_index(questions: DataFrame, folder: str) -> None:
    """Write the word index of all kept questions to the new folder ``folder``.

    ``postings`` has one row for each word of a question: how often it occurs (``n``) and how many words the question has. Each file is ordered by word, so a
    search reads only the pages that hold its words; the questions of a frequent word are spread evenly over all files. ``totals`` has the numbers of questions and of words.
    """
    kept = kept_questions(questions)
    words = kept.select("id", _terms(T.mention_text()).alias("terms")).select("id", F.size("terms").alias("length"), F.explode("terms").alias("word"))
    postings = words.groupBy("word", "id", "length").agg(F.count("*").alias("n"))
    path = os.path.join(folder, "postings")
    postings.sortWithinPartitions("word", "id").write.parquet(path)
    n_words = questions.sparkSession.read.parquet(path).agg(F.lit("words").alias("name"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    kept.agg(F.lit("questions").alias("name"), F.count("*").alias("n")).union(n_words).write.parquet(os.path.join(folder, "totals"))


def search_questions(spark: SparkSession, folder: str, phrases: Sequence[str] = PHRASES, k: int = 10) -> DataFrame:
    """The k best questions for each phrase by BM25, from an index written by ``write_question_index``.

    A phrase's words count once each, in any order and case. Questions with none of them are not listed. Equal scores (to six decimals) are ordered by id.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases) if p is not None], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(_terms(F.lower("phrase")))).alias("word"))
    # As many words as the phrases have; as literals they reach the index's files.
    words = [r.word for r in asked.select("word").distinct().collect()]
    found = spark.read.parquet(os.path.join(folder, "postings")).where(F.col("word").isin(words))
    totals = {r["name"]: r["n"] for r in spark.read.parquet(os.path.join(folder, "totals")).collect()}
    holding = found.groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(1 + (totals["questions"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    relative = F.col("length") * F.lit(totals["questions"] / max(1, totals["words"]))
    gain = F.col("rarity") * 2.2 * F.col("n") / (F.col("n") + 1.2 * (0.25 + 0.75 * relative))
    weighted = asked.join(holding, "word").select("phrase", "word", rarity.alias("rarity"))
    scores = found.join(weighted, "word").groupBy("phrase", "id").agg(F.round(F.sum(gain), 6).alias("score"))
    best = top_k_within(scores, ["phrase"], [F.desc("score"), F.asc("id")], k)
    return best.select("phrase", F.col("rank").cast("int").alias("rank"), "id", "score")


def run_question_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index to a new folder and answer the default phrases from it."""
    folder = fresh_dir(spark, "question-index")
    write_question_index(read_table(spark, tables_dir, QUESTIONS, "id", "title", "body", "tags"), folder)
    return search_questions(spark, folder)


# ---------------------------------------------------------------- topics


TOPIC_COLUMNS = {"topic": "int", "topic_words": "string", "share": "double", "mix": "array<double>"}


def question_topics(
    questions: DataFrame, stopwords: DataFrame, n_topics: int = 10, vocabulary: int = 5_000, max_share: float = 0.2, rounds: int = 40, seed: int = 1
) -> DataFrame:
    """Each kept question's main topic, the five words that mark this topic, its share of the question, and the shares of all topics.

    Topics are those of a latent Dirichlet allocation over the words of title, prose and tags. It knows the ``vocabulary`` most widespread words, without stop words, single
    characters, and words of more than ``max_share`` of the questions, which tell nothing apart. This bounds the model, which is all that the driver
    holds. A question without a known word has nulls in all columns but its id.
    """
    prose = T.prose_text(T.mention_text(), "clean")
    texts = kept_questions(questions).select("id", T.words(prose).alias("words"))
    spread = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    most = max_share * kept_questions(questions).count()
    telling = drop_stopwords(spread.where((F.length("word") > 1) & (F.col("n") > 1) & (F.col("n") <= most)), stopwords)
    known = [r.word for r in telling.orderBy(F.desc("n"), "word").limit(vocabulary).collect()]
    if not known:
        return texts.select("id", *[F.lit(None).cast(kind).alias(name) for name, kind in TOPIC_COLUMNS.items()])
    counted = CountVectorizerModel.from_vocabulary(known, "words", "counts").transform(texts)
    # Every round of the fit reads the counts again, which are much smaller than the texts.
    counted = checkpointed(counted.select("id", "counts", F.exists(vector_to_array("counts"), lambda n: n > 0).alias("some")))
    model = LDA(k=n_topics, maxIter=rounds, seed=seed, featuresCol="counts", subsamplingRate=0.2).fit(counted.where("some"))
    marks = {r.topic: " ".join(known[i] for i in r.termIndices) for r in model.describeTopics(5).collect()}
    mixed = model.transform(counted).select("id", F.when(F.col("some"), vector_to_array("topicDistribution")).alias("mix"))
    share = F.array_max("mix")
    placed = mixed.select("id", (F.array_position("mix", share) - 1).cast("int").alias("topic"), share.alias("share"), "mix")
    marked = F.get(F.array(*[F.lit(marks[t]) for t in range(n_topics)]), F.col("topic"))
    return placed.select("id", "topic", marked.alias("topic_words"), "share", "mix")


def run_question_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_topics(read_table(spark, tables_dir, QUESTIONS, "id", "title", "body", "tags"), read_table(spark, tables_dir, STOPWORDS))
