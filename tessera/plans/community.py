"""Jobs over the people who answer: whom to ask, who comes back, how long answers take, and who is linked to whom."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.ranking import top_k_within
from tessera.plans.posts import LANGS, user_language_scores
from tessera.session import checkpointed
from tessera.sources.tables import ANSWERS, QUESTIONS, kept_questions, read_table


def experts_for_unanswered(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS, k: int = 2) -> DataFrame:
    """The k users with the most answer points in the languages that an unanswered question mentions, its owner left out.

    Questions that mention the same languages have the same experts, so k + 1 users are ranked once for each set of languages that
    occurs. Each question takes the first k of them that are not its owner, without ranking anything itself.
    """
    open_questions = (
        kept_questions(questions)
        .select(F.col("id").alias("question_id"), "owner_user_id", F.array_sort(T.mentioned_languages(T.mention_text(), languages)).alias("languages"))
        .where(F.size("languages") > 0)
        .join(answers.select(F.col("parent_id").alias("question_id")), "question_id", "left_anti")
    )
    points = (
        open_questions.select("languages").distinct().select("languages", F.explode("languages").alias("language"))
        .join(user_language_scores(questions, answers, languages), "language")
        .groupBy("languages", "user_id").agg(F.sum("total_score").alias("points"))
    )
    best = top_k_within(points, ["languages"], [F.desc("points"), F.asc("user_id")], k + 1)
    experts = best.groupBy("languages").agg(F.array_sort(F.collect_list(F.struct("rank", "user_id", "points"))).alias("experts"))
    others = F.filter("experts", lambda e: F.col("owner_user_id").isNull() | (e["user_id"] != F.col("owner_user_id")))
    return (
        open_questions.join(experts, "languages")
        .select("question_id", F.posexplode(F.slice(others, 1, k)).alias("place", "expert"))
        .select("question_id", (F.col("place") + 1).alias("rank"), "expert.user_id", "expert.points")
    )


def answerer_retention(answers: DataFrame) -> DataFrame:
    """Of the users who first answered in a month, how many answered in each later month.

    A user's distinct months are one short list, so answers are combined before the only large shuffle.
    """
    months = answers.where(F.col("owner_user_id").isNotNull()).groupBy("owner_user_id").agg(
        F.collect_set(F.trunc("creation_date", "month")).alias("months")
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("n_users"))
    # Everyone is active in the first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "n_users", (F.col("n_users") / everyone).alias("share"))


def answer_wait_curves(
    questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS, hours: Sequence[int] = (1, 6, 24, 72, 168, 720)
) -> DataFrame:
    """The share of questions about each language that are answered within some hours, and how many are open longer.

    Questions without an answer wait until the tables end; the Kaplan-Meier estimate takes them into account for as long as they were seen waiting. Waits are
    counted per second up to the longest of the ``hours``, so however many questions there are, a language's curve is a bounded number of rows.
    """
    first = answers.groupBy(F.col("parent_id").alias("id")).agg(F.min("creation_date").alias("first"))
    last = questions.select("creation_date").union(answers.select("creation_date")).agg(F.max("creation_date").alias("last")).first()["last"]
    mentioned = kept_questions(questions).select("id", "creation_date", F.explode(T.mentioned_languages(T.mention_text(), languages)).alias("language"))
    end = F.coalesce("first", F.lit(last).cast("timestamp_ntz"))
    waited = F.greatest(F.timestamp_diff("SECOND", F.col("creation_date"), end), F.lit(0))
    longest = 3600 * max(hours) + 1
    waits = mentioned.join(first, "id", "left").groupBy("language", F.least(waited, F.lit(longest)).alias("wait")).agg(
        F.count("*").alias("n"), F.count("first").alias("answered")
    )
    at_least = F.sum("n").over(Window.partitionBy("language").orderBy(F.desc("wait")))
    steps = waits.withColumn("open", 1 - F.col("answered") / at_least).withColumn("hours", F.explode(F.array(*[F.lit(int(h)) for h in hours])))
    within = F.col("wait") <= 3600 * F.col("hours")
    return steps.groupBy("language", "hours").agg(
        (1 - F.product(F.when(within, F.col("open")).otherwise(1.0))).alias("share_answered"),
        F.sum(F.when(within, 0).otherwise(F.col("n"))).alias("n_open"),
    ).select("language", "hours", "share_answered", "n_open")


def community_core(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """For every user linked to others by answering: the number of links, and the core of the network that the user belongs to.

    The core is the largest c for which some group has everyone linked to at least c others of it. Each user starts with the number of links as an
    estimate and lowers it to the largest c for which c neighbours have an estimate of at least c. Once nothing changes all estimates are exact. Neighbours are
    counted per estimate, so a user with very many links never becomes one long list.
    """
    asked = questions.where(F.col("owner_user_id").isNotNull()).select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("a"))
    gave = answers.where(F.col("owner_user_id").isNotNull()).select("parent_id", F.col("owner_user_id").alias("b")).distinct()
    pairs = asked.join(gave, "parent_id").where("a != b").select("a", "b")
    links = checkpointed(pairs.union(pairs.select("b", "a")).distinct())
    users = checkpointed(links.groupBy("a").agg(F.count("*").alias("n_links")))
    cores, total = users.select("a", F.col("n_links").cast("int").alias("core")), None
    while (now := cores.agg(F.sum("core")).first()[0]) != total:
        total = now
        near = links.join(cores.select(F.col("a").alias("b"), F.col("core").alias("other")), "b").join(cores, "a")
        counts = near.groupBy("a", F.least("core", "other").alias("core")).agg(F.count("*").alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("core")))
        cores = checkpointed(counts.select("a", F.least("core", at_least).cast("int").alias("core")).groupBy("a").agg(F.max("core").alias("core")))
    return users.join(cores, "a").select(F.col("a").alias("user_id"), "n_links", "core")


def run_answer_wait_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_wait_curves(read_table(spark, tables_dir, QUESTIONS), read_table(spark, tables_dir, ANSWERS))


def run_community_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community_core(read_table(spark, tables_dir, QUESTIONS), read_table(spark, tables_dir, ANSWERS))


def run_experts_for_unanswered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experts_for_unanswered(read_table(spark, tables_dir, QUESTIONS), read_table(spark, tables_dir, ANSWERS))


def run_answerer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answerer_retention(read_table(spark, tables_dir, ANSWERS))
