"""Post jobs against DuckDB statements of the same results, on two table folders."""

import pytest

from tessera.plans import posts, posts_sql
from tests.oracle import assert_same

CASES = [
    ("term_mentions", posts.run_term_mentions, posts_sql.TERM_MENTIONS),
    ("language_popularity", posts.run_language_popularity, posts_sql.LANGUAGE_POPULARITY),
    ("code_word_counts", posts.run_code_word_counts, posts_sql.CODE_WORD_COUNTS),
    ("prose_word_counts", posts.run_prose_word_counts, posts_sql.PROSE_WORD_COUNTS),
    ("prose_word_counts_compat", posts.run_prose_word_counts_compat, posts_sql.PROSE_WORD_COUNTS_COMPAT),
    ("prose_word_counts_draft", posts.run_prose_word_counts_draft, posts_sql.PROSE_WORD_COUNTS_DRAFT),
    ("top_words_code_vs_prose", posts.run_top_words_code_vs_prose, posts_sql.TOP_WORDS_CODE_VS_PROSE),
    ("split_code_prose", posts.run_split_code_prose, posts_sql.SPLIT_CODE_PROSE),
    ("answers_with_languages", posts.run_answers_with_languages, posts_sql.ANSWERS_WITH_LANGUAGES),
    ("user_language_scores", posts.run_user_language_scores, posts_sql.USER_LANGUAGE_SCORES),
    ("language_expert_ranking", posts.run_language_expert_ranking, posts_sql.LANGUAGE_EXPERT_RANKING),
    ("top_language_experts", posts.run_top_language_experts, posts_sql.TOP_LANGUAGE_EXPERTS),
    ("multi_language_experts", posts.run_multi_language_experts, posts_sql.MULTI_LANGUAGE_EXPERTS),
    ("language_cooccurrence", posts.run_language_cooccurrence, posts_sql.LANGUAGE_COOCCURRENCE),
    ("language_popularity_by_year", posts.run_language_popularity_by_year, posts_sql.LANGUAGE_POPULARITY_BY_YEAR),
    ("tag_counts", posts.run_tag_counts, posts_sql.TAG_COUNTS),
    ("unanswered_by_language", posts.run_unanswered_by_language, posts_sql.UNANSWERED_BY_LANGUAGE),
    ("language_answer_stats", posts.run_language_answer_stats, posts_sql.LANGUAGE_ANSWER_STATS),
    ("user_answer_stats", posts.run_user_answer_stats, posts_sql.USER_ANSWER_STATS),
    ("question_answer_summary", posts.run_question_answer_summary, posts_sql.QUESTION_ANSWER_SUMMARY),
    ("code_words_by_language", posts.run_code_words_by_language, posts_sql.CODE_WORDS_BY_LANGUAGE),
    ("code_share_by_language", posts.run_code_share_by_language, posts_sql.CODE_SHARE_BY_LANGUAGE),
    ("stopword_list_checks", posts.run_stopword_list_checks, posts_sql.STOPWORD_LIST_CHECKS),
    ("top_words", posts.run_top_words, posts_sql.TOP_WORDS),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)
