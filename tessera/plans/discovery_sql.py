"""DuckDB statement of the question search, over a view named like the table: every phrase meets every question."""

QUESTION_SEARCH = r"""
WITH t AS (SELECT id, regexp_extract_all(lower(concat_ws(' ', title, body, tags)), '[A-Za-z0-9_+]+') AS ws FROM questions
           WHERE title IS NOT NULL AND body IS NOT NULL AND tags IS NOT NULL),
p AS (SELECT phrase, unnest(list_distinct(string_split(phrase, ' '))) AS word
      FROM (VALUES ('sort a list by key'), ('null pointer exception'), ('read a large file in c++')) v(phrase)),
w AS (SELECT id, len(ws) AS size, unnest(ws) AS word FROM t),
f AS (SELECT id, size, word, count(*) AS f FROM w GROUP BY 1, 2, 3),
d AS (SELECT word, count(*) AS df FROM f GROUP BY 1),
n AS (SELECT count(*) AS n, avg(len(ws)) AS mean FROM t),
s AS (SELECT phrase, id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
      FROM f JOIN d USING (word) JOIN p USING (word) CROSS JOIN n GROUP BY 1, 2)
SELECT phrase, rank::INT AS rank, id, score
FROM (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id) AS rank FROM s) r WHERE rank <= 10
"""
