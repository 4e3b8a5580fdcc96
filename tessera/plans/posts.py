"""Jobs over question and answer posts.

Languages are found as whole tokens in the lower-cased title, body and tags;
words are counted inside and outside ``<code>`` spans; answer scores are
summed per user and language and ranked.

Scale notes: every count is a hash aggregate with a partial (map-side) phase,
so hot words, hot users and hot questions are combined before any shuffle.
Stop words are removed after counting, when only one row per word is left; the
stop list is small and Catalyst broadcasts it only when its measured size is
under the broadcast threshold. Top-k results use a group limit that also runs
before the shuffle; full rankings use the range-sliced ``rank_within``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.ranking import rank_within, top_k, top_k_within
from tessera.sources.tables import ANSWERS, QUESTIONS, STOPWORDS, kept_questions, read_table

LANGS = T.DEFAULT_LANGUAGES


# ---------------------------------------------------------------- building blocks


def clean_stopwords(stopwords: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased, without empty entries."""
    norm = T.normalized_word("word")
    return stopwords.select(norm.alias("word")).where(F.col("word") != "").distinct()


def drop_stopwords(counts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose ``word`` is not a stop word."""
    return counts.join(clean_stopwords(stopwords), "word", "left_anti")


def question_mentions(questions: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """(id, language) for every language a kept question mentions, once each."""
    return kept_questions(questions).select(
        "id", F.explode(T.mentioned_languages(T.mention_text(), languages)).alias("language")
    )


def _question_texts(questions: DataFrame) -> DataFrame:
    return kept_questions(questions).select("id", T.question_text().alias("text"))


def _count_words(texts: DataFrame, text_col: str, keys: Sequence[str] = ()) -> DataFrame:
    return (
        texts.select(*keys, F.explode(T.words(F.col(text_col))).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------- languages


def term_mentions(questions: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Which languages each question mentions: one row per (id, language)."""
    return question_mentions(questions, languages)


def language_popularity(questions: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Number of kept questions mentioning each language; unmentioned languages give no row."""
    return question_mentions(questions, languages).groupBy("language").agg(F.count(F.lit(1)).alias("n_questions"))


def language_cooccurrence(questions: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Questions mentioning each unordered pair of languages together (language_a < language_b).

    A question yields at most L·(L-1)/2 pairs for L listed languages, a bound
    set by the parameter rather than the data.
    """
    langs = F.array_sort(T.mentioned_languages(T.mention_text(), languages))
    pairs = F.flatten(
        F.transform(
            langs,
            lambda x, i: F.transform(
                F.slice(langs, i + 2, F.greatest(F.size(langs) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("language_a"), y.alias("language_b")),
            ),
        )
    )
    return (
        kept_questions(questions)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.language_a").alias("language_a"), F.col("p.language_b").alias("language_b"))
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )


def language_popularity_by_year(questions: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Questions mentioning each language per creation year, and their share of that year's questions."""
    kept = kept_questions(questions).select(
        F.year("creation_date").alias("year"), T.mentioned_languages(T.mention_text(), languages).alias("langs")
    )
    per_year = kept.groupBy("year").agg(F.count(F.lit(1)).alias("n_year"))
    counts = (
        kept.select("year", F.explode("langs").alias("language"))
        .groupBy("year", "language")
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )
    return counts.join(per_year, "year").select(
        F.col("year").cast("int").alias("year"),
        "language",
        "n_questions",
        (F.col("n_questions") / F.col("n_year")).alias("share"),
    )


def tag_counts(questions: DataFrame) -> DataFrame:
    """Questions carrying each tag; tags trimmed, empty parts ignored, repeats in a row counted once."""
    return (
        questions.where(F.col("tags").isNotNull())
        .select(F.explode(T.tag_set(F.col("tags"))).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )


# ---------------------------------------------------------------- code and prose


def split_code_prose(questions: DataFrame) -> DataFrame:
    """Each kept question's code (span contents joined by spaces) and clean prose."""
    return _question_texts(questions).select(
        "id", T.code_text(F.col("text")).alias("code"), T.prose_text(F.col("text"), "clean").alias("prose")
    )


def code_word_counts(questions: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of each non-stop word inside code spans of kept questions."""
    code = _question_texts(questions).select(T.code_text(F.col("text")).alias("code"))
    return drop_stopwords(_count_words(code, "code"), stopwords)


def prose_word_counts(questions: DataFrame, stopwords: DataFrame, mode: str = "clean") -> DataFrame:
    """Occurrences of each non-stop word in the prose of kept questions (see ``prose_text`` modes)."""
    prose = _question_texts(questions).select(T.prose_text(F.col("text"), mode).alias("prose"))
    return drop_stopwords(_count_words(prose, "prose"), stopwords)


def word_sequence_counts(questions: DataFrame, length: int = 3) -> DataFrame:
    """How often each run of ``length`` consecutive words occurs in prose, and in how many questions.

    Sorting a question's own sequences marks the first of equal ones, so occurrences and questions come from one aggregate.
    """
    words = _question_texts(questions).select(T.words(T.prose_text(F.col("text"), "clean")).alias("words")).where(F.size("words") >= length)
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    runs = words.select(F.array_sort(F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("runs"))
    before = F.concat(F.array(F.lit("")), F.slice("runs", 1, F.size("runs") - 1))
    marked = runs.select("runs", before.alias("before")).select(F.explode(F.arrays_zip("runs", "before")).alias("run"))
    return marked.groupBy(F.col("run.runs").alias("sequence")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("run.runs") != F.col("run.before"), 1)).alias("n_questions")
    )


def top_words_code_vs_prose(questions: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest words of code and of clean prose, from one scan of the questions."""
    texts = _question_texts(questions)
    sections = texts.select(
        F.explode(
            F.array(
                F.struct(F.lit("code").alias("section"), T.code_text(F.col("text")).alias("body")),
                F.struct(F.lit("prose").alias("section"), T.prose_text(F.col("text"), "clean").alias("body")),
            )
        ).alias("s")
    ).select("s.section", "s.body")
    counts = drop_stopwords(_count_words(sections, "body", ["section"]), stopwords)
    ranked = top_k_within(counts, ["section"], [F.desc("n"), F.asc("word")], k)
    return ranked.select("section", F.col("rank").cast("int").alias("rank"), "word", "n")


def code_words_by_language(
    questions: DataFrame, stopwords: DataFrame, languages: Sequence[str] = LANGS, k: int = 10
) -> DataFrame:
    """The k commonest non-stop code words among questions mentioning each language.

    Each question's code is tokenized once and counted per (set of mentioned
    languages, word); only those partial counts, far fewer than the
    occurrences, are spread over the individual languages.
    """
    per_q = kept_questions(questions).select(
        T.mentioned_languages(T.mention_text(), languages).alias("langs"),
        T.code_text(T.question_text()).alias("code"),
    ).where(F.size("langs") > 0)
    by_set = _count_words(per_q, "code", ["langs"])
    counts = (
        by_set.select(F.explode("langs").alias("language"), "word", "n")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )
    counts = drop_stopwords(counts, stopwords)
    ranked = top_k_within(counts, ["language"], [F.desc("n"), F.asc("word")], k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "word", "n")


def code_share_by_language(questions: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Per mentioned language: questions, questions with code words, and the code share of all words."""
    text = T.question_text()
    per_q = kept_questions(questions).select(
        T.mentioned_languages(T.mention_text(), languages).alias("langs"),
        F.size(T.words(T.code_text(text))).cast("long").alias("code_words"),
        F.size(T.words(T.prose_text(text, "clean"))).cast("long").alias("prose_words"),
    )
    total = F.sum(F.col("code_words") + F.col("prose_words"))
    return (
        per_q.select(F.explode("langs").alias("language"), "code_words", "prose_words")
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.count(F.when(F.col("code_words") > 0, 1)).alias("n_with_code"),
            F.when(total != 0, F.sum("code_words") / total).alias("code_share"),
        )
    )


def top_words(counts: DataFrame, k: int | None = None) -> DataFrame:
    """Word counts ranked by count descending, then word; all of them, or the first ``k``.

    The first k come from a bounded take-ordered; the full ranking is numbered
    in range slices, so no task holds all words.
    """
    order = [F.desc("n"), F.asc("word")]
    ranked = top_k(counts, order, k) if k is not None else rank_within(counts, [], order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def code_word_occurrences(questions: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per non-stop word occurrence inside the code spans of kept questions."""
    code = _question_texts(questions).select(T.code_text(F.col("text")).alias("code"))
    words = code.select(F.explode(T.words(F.col("code"))).alias("word"))
    return drop_stopwords(words, stopwords)


def approx_top_code_words(questions: DataFrame, stopwords: DataFrame, k: int = 50, eps: float = 0.0001) -> DataFrame:
    """The commonest code words found with bounded memory, with estimated counts.

    Estimates are within eps·N of the true counts (N: all counted occurrences).
    """
    from tessera.operators.sketch import frequent_items

    return frequent_items(code_word_occurrences(questions, stopwords), "word", k, eps).select("word", "est_n")


# ---------------------------------------------------------------- answers and experts


def answers_with_languages(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Each owned answer row paired with every language its question mentions."""
    owned = answers.where(F.col("owner_user_id").isNotNull()).select(
        F.col("id").alias("answer_id"),
        F.col("parent_id").alias("question_id"),
        F.col("owner_user_id").alias("user_id"),
        "score",
    )
    mentions = question_mentions(questions, languages).withColumnRenamed("id", "question_id")
    return owned.join(mentions, "question_id").select("answer_id", "question_id", "language", "user_id", "score")


def user_language_scores(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Summed answer score of each user on questions mentioning each language."""
    return (
        answers_with_languages(questions, answers, languages)
        .groupBy("user_id", "language")
        .agg(F.sum("score").cast("long").alias("total_score"))
    )


def _expert_order():
    return [F.desc("total_score"), F.asc("user_id")]


def language_expert_ranking(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Every user ranked within each language by total score, ties by user id."""
    scores = user_language_scores(questions, answers, languages)
    ranked = rank_within(scores, ["language"], _expert_order())
    return ranked.select("language", "rank", "user_id", "total_score")


def top_language_experts(
    questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS, k: int = 2
) -> DataFrame:
    """The first k users of each language's ranking."""
    scores = user_language_scores(questions, answers, languages)
    ranked = top_k_within(scores, ["language"], _expert_order(), k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "user_id", "total_score")


def multi_language_experts(
    questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS, k: int = 10
) -> DataFrame:
    """Users among the top k experts of two or more languages, with those languages."""
    scores = user_language_scores(questions, answers, languages)
    top = top_k_within(scores, ["language"], _expert_order(), k)
    return (
        top.groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_languages"), F.sort_array(F.collect_list("language")).alias("languages"))
        .where(F.col("n_languages") >= 2)
    )


def language_answer_stats(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Per language: answer rows, distinct answerers, total and mean score."""
    return (
        answers_with_languages(questions, answers, languages)
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.countDistinct("user_id").alias("n_users"),
            F.sum("score").cast("long").alias("total_score"),
        )
        .withColumn("mean_score", F.col("total_score") / F.col("n_answers"))
    )


def approx_distinct_answerers(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Estimated distinct answerers per language, from one theta sketch of at most 2^14 hashes each.

    The sketch counts exactly until it is full and is about 1% off beyond.
    """
    pairs = answers_with_languages(questions, answers, languages).select("language", "user_id")
    sketch = F.theta_sketch_agg("user_id", 14)
    return pairs.groupBy("language").agg(F.theta_sketch_estimate(sketch).cast("long").alias("approx_users"))


def unanswered_by_language(questions: DataFrame, answers: DataFrame, languages: Sequence[str] = LANGS) -> DataFrame:
    """Per mentioned language: mentioning questions and those that no answer row points to."""
    answered = answers.select(F.col("parent_id").alias("id")).distinct().withColumn("answered", F.lit(True))
    return (
        question_mentions(questions, languages)
        .join(answered, "id", "left")
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.count(F.when(F.col("answered").isNull(), 1)).alias("n_unanswered"),
        )
    )


def user_answer_stats(answers: DataFrame) -> DataFrame:
    """Per answering user: answers, questions answered, total and mean score, first and last answer.

    Copies of an answer share its id, so one row per id is kept before the
    per-user aggregate, which then counts rows instead of distinct ids.
    """
    distinct_rows = answers.where(F.col("owner_user_id").isNotNull()).dropDuplicates(["id"])
    return (
        distinct_rows.groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.countDistinct("parent_id").alias("n_questions"),
            F.sum("score").cast("long").alias("total_score"),
            F.min("creation_date").alias("first_answer"),
            F.max("creation_date").alias("last_answer"),
        )
        .select(
            "user_id",
            "n_answers",
            "n_questions",
            "total_score",
            (F.col("total_score") / F.col("n_answers")).alias("mean_score"),
            "first_answer",
            "last_answer",
        )
    )


def question_answer_summary(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per question: distinct answers, best score and seconds to the first answer.

    Copies of an answer change neither a distinct count, a maximum nor a
    minimum, so no separate de-duplication shuffle is needed.
    """
    per_q = (
        answers.select("id", "parent_id", "score", "creation_date")
        .groupBy(F.col("parent_id").alias("id"))
        .agg(
            F.countDistinct("id").alias("n_answers"),
            F.max("score").alias("best_score"),
            F.min("creation_date").alias("first_answer"),
        )
    )
    return (
        questions.select("id", "creation_date")
        .join(per_q, "id", "left")
        .select(
            "id",
            F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"),
            "best_score",
            F.timestamp_diff("SECOND", F.col("creation_date"), F.col("first_answer")).alias("first_answer_s"),
        )
    )


def stopword_list_checks(stopwords: DataFrame) -> DataFrame:
    """One row per distinct raw stop-word entry with its normalized form and first problem found."""
    norm = T.normalized_word("raw")
    return (
        stopwords.groupBy(F.col("word").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("normalized", norm)
        .select(
            "raw",
            "normalized",
            F.when(F.col("normalized") == "", "empty")
            .when(~F.col("normalized").rlike(f"^{T.WORD_PATTERN}$"), "not_a_word")
            .when(F.col("normalized") != F.col("raw"), "changed")
            .otherwise("ok")
            .alias("problem"),
            "n_lines",
        )
    )


def counts_as_lines(counts: DataFrame) -> DataFrame:
    """Render (language, n_questions) rows as '(language,count)' lines."""
    return counts.select(
        F.concat(F.lit("("), F.col("language"), F.lit(","), F.col("n_questions").cast("string"), F.lit(")")).alias(
            "line"
        )
    )


# ---------------------------------------------------------------- runners over a tables folder


def _q(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, QUESTIONS)


def _a(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, ANSWERS)


def _s(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, STOPWORDS)


def run_term_mentions(spark, d):
    return term_mentions(_q(spark, d))


def run_language_popularity(spark, d):
    return language_popularity(_q(spark, d))


def run_language_cooccurrence(spark, d):
    return language_cooccurrence(_q(spark, d))


def run_language_popularity_by_year(spark, d):
    return language_popularity_by_year(_q(spark, d))


def run_tag_counts(spark, d):
    return tag_counts(_q(spark, d))


def run_split_code_prose(spark, d):
    return split_code_prose(_q(spark, d))


def run_code_word_counts(spark, d):
    return code_word_counts(_q(spark, d), _s(spark, d))


def run_prose_word_counts(spark, d):
    return prose_word_counts(_q(spark, d), _s(spark, d), "clean")


def run_prose_word_counts_compat(spark, d):
    return prose_word_counts(_q(spark, d), _s(spark, d), "compat")


def run_prose_word_counts_draft(spark, d):
    return prose_word_counts(_q(spark, d), _s(spark, d), "draft")


def run_word_sequence_counts(spark, d):
    return word_sequence_counts(_q(spark, d))


def run_top_words_code_vs_prose(spark, d):
    return top_words_code_vs_prose(_q(spark, d), _s(spark, d))


def run_code_words_by_language(spark, d):
    return code_words_by_language(_q(spark, d), _s(spark, d))


def run_code_share_by_language(spark, d):
    return code_share_by_language(_q(spark, d))


def run_top_words(spark, d):
    """Every non-stop code word ranked by its count."""
    return top_words(code_word_counts(_q(spark, d), _s(spark, d)))


def run_approx_top_code_words(spark, d):
    return approx_top_code_words(_q(spark, d), _s(spark, d))


def run_answers_with_languages(spark, d):
    return answers_with_languages(_q(spark, d), _a(spark, d))


def run_user_language_scores(spark, d):
    return user_language_scores(_q(spark, d), _a(spark, d))


def run_language_expert_ranking(spark, d):
    return language_expert_ranking(_q(spark, d), _a(spark, d))


def run_top_language_experts(spark, d):
    return top_language_experts(_q(spark, d), _a(spark, d))


def run_multi_language_experts(spark, d):
    return multi_language_experts(_q(spark, d), _a(spark, d))


def run_language_answer_stats(spark, d):
    return language_answer_stats(_q(spark, d), _a(spark, d))


def run_approx_distinct_answerers(spark, d):
    return approx_distinct_answerers(_q(spark, d), _a(spark, d))


def run_unanswered_by_language(spark, d):
    return unanswered_by_language(_q(spark, d), _a(spark, d))


def run_user_answer_stats(spark, d):
    return user_answer_stats(_a(spark, d))


def run_question_answer_summary(spark, d):
    return question_answer_summary(_q(spark, d), _a(spark, d))


def run_stopword_list_checks(spark, d):
    return stopword_list_checks(_s(spark, d))


def write_language_counts_text(questions: DataFrame, folder: str, languages: Sequence[str] = LANGS) -> None:
    """Write '(language,count)' lines for the language counts into ``folder``, which must be empty."""
    from tessera.sources.ingest import write_lines

    write_lines(counts_as_lines(language_popularity(questions, languages)), "line", folder)


def run_language_counts_text(spark, d):
    """Write the default language counts as text into a new folder and return the lines read back."""
    from tessera.session import fresh_dir

    folder = fresh_dir(spark, "language-counts")
    write_language_counts_text(_q(spark, d), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))
