"""Jobs over the tags of questions: which tags imply others, and which tags untagged questions should have."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.ranking import top_k_within
from tessera.session import checkpointed
from tessera.sources.tables import QUESTIONS, read_table

# Words that a tag is learned from: markup stays, so tags of code-heavy questions know their elements.
LEARNED_WORD = "[a-z0-9_+]+"


def tag_association_rules(questions: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Which tags imply another: questions with all tags of ``antecedent`` also carry ``consequent``.

    Support is the share of all tagged questions that carry the rule's tags, confidence the share among those with the antecedent, and lift compares
    that with the consequent's share of all. Both limits are inclusive. Frequent sets of any size come from parallel FP-growth,
    which deals the questions out by their frequent tags; the rules are joins between those sets.
    """
    spark = questions.sparkSession
    tagged = questions.select(T.tag_set(F.col("tags")).alias("items")).where(F.size("items") > 0)
    total = tagged.count()
    if not total:
        return spark.createDataFrame([], "antecedent string, consequent string, n_questions long, confidence double, lift double")
    # The search rounds its limit; slightly below it no set at the limit is lost, and the exact limit follows.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0).fit(tagged)
    sets = checkpointed(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")))
    sets = sets.where(F.col("n") / total >= min_support)
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n")
    having = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_antecedent")
    return rules.join(having, "antecedent").where(confidence >= min_confidence).join(single, "consequent").select(
        F.array_join("antecedent", "|").alias("antecedent"), "consequent", F.col("n").alias("n_questions"),
        confidence.alias("confidence"), (confidence / (F.col("n_consequent") / total)).alias("lift"),
    )


def _words_of(questions: DataFrame) -> DataFrame:
    text = F.lower(F.concat("title", F.lit(" "), "body"))
    return questions.select("*", F.explode(F.regexp_extract_all(text, F.lit(LEARNED_WORD), 0)).alias("word"))


def _strongest(tags: DataFrame, k: int) -> list[str]:
    """The tags that can be among the k best of a question that has no word in common with them.

    Without common words a tag scores better the more questions and the fewer words it has, whatever the question. So of the tags with equally many
    questions k matter at most, and of those only the ones that fewer than k others beat on both counts.
    """
    # Where no word of the question is known, only the number of questions counts.
    found = {r.tag for r in tags.orderBy(F.desc("questions"), "tag").limit(k).collect()}
    fewest: list[int] = []
    for row in sorted(top_k_within(tags, ["questions"], ["words", "tag"], k).collect(), key=lambda r: (-r.questions, r.words, r.tag)):
        if len(fewest) < k or row.words < fewest[-1]:
            found.add(row.tag)
            fewest = sorted([*fewest, row.words])[:k]
    return sorted(found)


def suggest_tags(questions: DataFrame, k: int = 3) -> DataFrame:
    """The k likeliest tags of each untagged question, by multinomial naive Bayes over the words of the tagged ones.

    The model is a table with one row for each tag and word that occur together. Only these meet the questions' words; for all other words a tag's share of
    the score is one number times the count of known words. Words are counted per set of tags before they are spread over the
    tags, and per question before they are joined, since markup words occur nearly everywhere. Questions without a title or body are left out.
    """
    texts = questions.where("id is not null and title is not null and body is not null").select(
        "id", "title", "body", F.coalesce(T.tag_set(F.col("tags")), F.array().cast("array<string>")).alias("tag_set")
    )
    tagged, untagged = texts.where(F.size("tag_set") > 0), texts.where(F.size("tag_set") == 0)
    by_set = _words_of(tagged).groupBy("tag_set", "word").agg(F.count("*").alias("n"))
    model = checkpointed(by_set.select(F.explode("tag_set").alias("tag"), "word", "n").groupBy("tag", "word").agg(F.sum("n").alias("n")))
    sizes = model.groupBy("tag").agg(F.sum("n").alias("words"))
    carried = tagged.select(F.explode("tag_set").alias("tag")).groupBy("tag").agg(F.count("*").alias("questions"))
    tags = checkpointed(carried.join(sizes, "tag", "left").fillna(0, ["words"]))
    total, vocabulary = tagged.count(), model.select("word").distinct().count()

    counted = _words_of(untagged).groupBy("id", "word").agg(F.count("*").alias("times"))
    known = checkpointed(counted.join(model.select("word").distinct(), "word", "left_semi"))
    asked = untagged.select("id").distinct().join(known.groupBy("id").agg(F.sum("times").alias("known")), "id", "left").fillna(0, ["known"])
    shared = known.join(model, "word").groupBy("id", "tag").agg(F.sum(F.col("times") * F.log(F.col("n") + 1)).alias("gain"))
    likely = asked.select("id", F.explode(F.array(*map(F.lit, _strongest(tags, k))).cast("array<string>")).alias("tag"), F.lit(0.0).alias("gain"))
    candidates = shared.unionByName(likely).groupBy("id", "tag").agg(F.sum("gain").alias("gain"))
    score = F.log(F.col("questions") / total) - F.col("known") * F.log(F.col("words") + vocabulary) + F.col("gain")
    scored = candidates.join(tags, "tag").join(asked, "id").select("id", "tag", F.round(score, 6).alias("score"))
    return top_k_within(scored, ["id"], [F.desc("score"), F.asc("tag")], k).select("id", F.col("rank").cast("int").alias("rank"), "tag", "score")


def run_tag_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_association_rules(read_table(spark, tables_dir, QUESTIONS, "tags"))


def run_suggest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_tags(read_table(spark, tables_dir, QUESTIONS, "id", "title", "body", "tags"))
