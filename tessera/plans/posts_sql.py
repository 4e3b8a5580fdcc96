"""DuckDB statements stating what the post jobs return, over views named like the tables.

They tokenize text into arrays and intersect, where the Spark jobs search with
anchored patterns, so the two phrasings check each other.
"""

_KEPT = "SELECT * FROM questions WHERE id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL AND tags IS NOT NULL"
_MENTIONS = f"""
SELECT DISTINCT k.id, t.language
FROM ({_KEPT}) k,
     unnest(regexp_extract_all(lower(k.title || ' ' || k.body || ' ' || k.tags), '[a-z0-9_+]+')) AS t(language)
WHERE t.language IN ('python', 'java', 'scala', 'c', 'c++')
"""
_STOP = r"""
SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stopwords
WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''
"""
_TEXT = f"SELECT id, lower(title || ' ' || body) AS text FROM ({_KEPT}) k"
_CODE = (
    "array_to_string(regexp_extract_all(text, '(?s)<code>(.*?)</code>', 1), ' ')"
)
_PROSE_CLEAN = "regexp_replace(regexp_replace(text, '(?s)<code>.*?</code>', ' ', 'g'), '<[^<>]*>', ' ', 'g')"
_PROSE_COMPAT = "regexp_replace(text, '(?s) <code>.*?</code>|<.*?>', '', 'g')"
_PROSE_DRAFT = "regexp_replace(text, '(?s) <code>.*?</code>', '', 'g')"


def _word_counts(expr: str) -> str:
    return f"""
SELECT w.word, count(*)::BIGINT AS n
FROM (SELECT {expr} AS body FROM ({_TEXT}) x) s, unnest(regexp_extract_all(s.body, '[A-Za-z0-9_'']+')) AS w(word)
WHERE w.word NOT IN (SELECT word FROM ({_STOP}) sw)
GROUP BY w.word
"""


_SCORES = f"""
SELECT a.owner_user_id AS user_id, m.language, sum(a.score)::BIGINT AS total_score
FROM answers a JOIN ({_MENTIONS}) m ON a.parent_id = m.id
WHERE a.owner_user_id IS NOT NULL
GROUP BY 1, 2
"""
_RANKING = f"""
SELECT language, row_number() OVER (PARTITION BY language ORDER BY total_score DESC, user_id)::INT AS rank,
       user_id, total_score
FROM ({_SCORES}) s
"""

LANGUAGE_POPULARITY = f"SELECT language, count(*)::BIGINT AS n_questions FROM ({_MENTIONS}) m GROUP BY language"
TERM_MENTIONS = _MENTIONS
CODE_WORD_COUNTS = _word_counts(_CODE)
PROSE_WORD_COUNTS = _word_counts(_PROSE_CLEAN)
PROSE_WORD_COUNTS_COMPAT = _word_counts(_PROSE_COMPAT)
PROSE_WORD_COUNTS_DRAFT = _word_counts(_PROSE_DRAFT)
TOP_WORDS_CODE_VS_PROSE = f"""
SELECT section, rank, word, n FROM (
  SELECT section, row_number() OVER (PARTITION BY section ORDER BY n DESC, word)::INT AS rank, word, n
  FROM (SELECT 'code' AS section, * FROM ({CODE_WORD_COUNTS}) c
        UNION ALL SELECT 'prose', * FROM ({PROSE_WORD_COUNTS}) p) u
) r WHERE rank <= 5
"""
SPLIT_CODE_PROSE = f"SELECT id, {_CODE} AS code, {_PROSE_CLEAN} AS prose FROM ({_TEXT}) t"
ANSWERS_WITH_LANGUAGES = f"""
SELECT a.id AS answer_id, a.parent_id AS question_id, m.language, a.owner_user_id AS user_id, a.score
FROM answers a JOIN ({_MENTIONS}) m ON a.parent_id = m.id WHERE a.owner_user_id IS NOT NULL
"""
USER_LANGUAGE_SCORES = _SCORES
LANGUAGE_EXPERT_RANKING = _RANKING
TOP_LANGUAGE_EXPERTS = f"SELECT * FROM ({_RANKING}) r WHERE rank <= 2"
MULTI_LANGUAGE_EXPERTS = f"""
SELECT user_id, count(*)::INT AS n_languages, list_sort(list(language)) AS languages
FROM ({_RANKING}) r WHERE rank <= 10 GROUP BY user_id HAVING count(*) >= 2
"""
LANGUAGE_COOCCURRENCE = f"""
SELECT a.language AS language_a, b.language AS language_b, count(*)::BIGINT AS n_questions
FROM ({_MENTIONS}) a JOIN ({_MENTIONS}) b ON a.id = b.id AND a.language < b.language
GROUP BY 1, 2
"""
LANGUAGE_POPULARITY_BY_YEAR = f"""
WITH k AS (SELECT id, year(creation_date)::INT AS year FROM ({_KEPT}) q),
     y AS (SELECT year, count(*) AS n FROM k GROUP BY year)
SELECT k.year, m.language, count(*)::BIGINT AS n_questions, count(*) / any_value(y.n) AS share
FROM k JOIN ({_MENTIONS}) m ON k.id = m.id JOIN y ON y.year = k.year
GROUP BY k.year, m.language
"""
TAG_COUNTS = r"""
SELECT tag, count(*)::BIGINT AS n_questions FROM (
  SELECT DISTINCT q.id, regexp_replace(t.tag, '^\s+|\s+$', '', 'g') AS tag
  FROM questions q, unnest(string_split(q.tags, '|')) AS t(tag) WHERE q.tags IS NOT NULL
) x WHERE tag <> '' GROUP BY tag
"""
UNANSWERED_BY_LANGUAGE = f"""
SELECT language, count(*)::BIGINT AS n_questions,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.parent_id = m.id))::BIGINT AS n_unanswered
FROM ({_MENTIONS}) m GROUP BY language
"""
LANGUAGE_ANSWER_STATS = f"""
SELECT language, count(*)::BIGINT AS n_answers, count(DISTINCT user_id)::BIGINT AS n_users,
       sum(score)::BIGINT AS total_score, sum(score) / count(*) AS mean_score
FROM ({ANSWERS_WITH_LANGUAGES}) x GROUP BY language
"""
USER_ANSWER_STATS = """
SELECT owner_user_id AS user_id, count(DISTINCT id)::BIGINT AS n_answers, count(DISTINCT parent_id)::BIGINT AS n_questions,
       sum(score)::BIGINT AS total_score, sum(score) / count(DISTINCT id) AS mean_score,
       min(creation_date) AS first_answer, max(creation_date) AS last_answer
FROM (SELECT DISTINCT * FROM answers WHERE owner_user_id IS NOT NULL) a GROUP BY owner_user_id
"""
QUESTION_ANSWER_SUMMARY = """
WITH a AS (SELECT DISTINCT * FROM answers),
     s AS (SELECT parent_id, count(DISTINCT id) AS n, max(score) AS best, min(creation_date) AS first FROM a GROUP BY parent_id)
SELECT q.id, coalesce(s.n, 0)::BIGINT AS n_answers, s.best AS best_score,
       (epoch_us(s.first) - epoch_us(q.creation_date)) // 1000000 AS first_answer_s
FROM questions q LEFT JOIN s ON s.parent_id = q.id
"""
CODE_WORDS_BY_LANGUAGE = f"""
WITH w AS (
  SELECT m.language, x.word, count(*)::BIGINT AS n
  FROM ({_TEXT}) t JOIN ({_MENTIONS}) m ON t.id = m.id,
       unnest(regexp_extract_all({_CODE}, '[A-Za-z0-9_'']+')) AS x(word)
  WHERE x.word NOT IN (SELECT word FROM ({_STOP}) sw)
  GROUP BY 1, 2)
SELECT * FROM (
  SELECT language, row_number() OVER (PARTITION BY language ORDER BY n DESC, word)::INT AS rank, word, n FROM w
) r WHERE rank <= 10
"""
CODE_SHARE_BY_LANGUAGE = f"""
WITH q AS (
  SELECT id, len(regexp_extract_all({_CODE}, '[A-Za-z0-9_'']+')) AS cw,
             len(regexp_extract_all({_PROSE_CLEAN}, '[A-Za-z0-9_'']+')) AS pw
  FROM ({_TEXT}) t)
SELECT m.language, count(*)::BIGINT AS n_questions, count(*) FILTER (WHERE cw > 0)::BIGINT AS n_with_code,
       CASE WHEN sum(cw + pw) <> 0 THEN sum(cw) / sum(cw + pw) END AS code_share
FROM q JOIN ({_MENTIONS}) m ON q.id = m.id GROUP BY m.language
"""
STOPWORD_LIST_CHECKS = r"""
WITH r AS (SELECT word AS raw, count(*)::BIGINT AS n_lines FROM stopwords GROUP BY word),
     n AS (SELECT raw, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS normalized, n_lines FROM r)
SELECT raw, normalized,
       CASE WHEN normalized = '' THEN 'empty'
            WHEN NOT regexp_full_match(normalized, '[A-Za-z0-9_'']+') THEN 'not_a_word'
            WHEN normalized <> raw THEN 'changed' ELSE 'ok' END AS problem,
       n_lines
FROM n
"""
LANGUAGE_COUNTS_TEXT = f"SELECT '(' || language || ',' || n_questions || ')' AS line FROM ({LANGUAGE_POPULARITY}) p"
STREAM_LANGUAGE_POPULARITY = LANGUAGE_POPULARITY
TOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM ({CODE_WORD_COUNTS}) c
"""
WORD_SEQUENCE_COUNTS = f"""
WITH w AS (SELECT id, regexp_extract_all({_PROSE_CLEAN}, '[A-Za-z0-9_'']+') AS w FROM ({_TEXT}) x),
s AS (SELECT id, unnest(list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS sequence FROM w)
SELECT sequence, count(*)::BIGINT AS n, count(DISTINCT id)::BIGINT AS n_questions FROM s GROUP BY sequence
"""
