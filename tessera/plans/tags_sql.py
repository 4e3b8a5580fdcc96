"""DuckDB statement of the suggested tags, over a view named like the table: every tag is scored for every question."""

SUGGEST_TAGS = r"""
WITH t AS (SELECT id, lower(title || ' ' || body) AS text,
                  list_distinct(list_filter(list_transform(string_split(coalesce(tags, ''), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS ts
           FROM questions WHERE title IS NOT NULL AND body IS NOT NULL),
w AS (SELECT id, ts, unnest(regexp_extract_all(text, '[a-z0-9_+]+')) AS word FROM t),
tw AS (SELECT tag, word, count(*) AS n FROM (SELECT unnest(ts) AS tag, word FROM w WHERE len(ts) > 0) x GROUP BY 1, 2),
q AS (SELECT tag, count(*) AS q FROM (SELECT unnest(ts) AS tag FROM t WHERE len(ts) > 0) x GROUP BY 1),
tags AS (SELECT q.tag, q.q, coalesce(sum(n), 0) AS size FROM q LEFT JOIN tw ON tw.tag = q.tag GROUP BY 1, 2),
v AS (SELECT (SELECT count(DISTINCT word) FROM tw) AS v, (SELECT count(*) FROM t WHERE len(ts) > 0) AS total),
u AS (SELECT id, word, count(*) AS c FROM w WHERE len(ts) = 0 AND word IN (SELECT word FROM tw) GROUP BY 1, 2),
s AS (SELECT t.id, tags.tag,
             round(ln(tags.q / v.total) + coalesce(sum(u.c * ln((coalesce(tw.n, 0) + 1) / (tags.size + v.v))), 0), 6) AS score
      FROM t CROSS JOIN tags CROSS JOIN v LEFT JOIN u ON u.id = t.id LEFT JOIN tw ON tw.tag = tags.tag AND tw.word = u.word
      WHERE len(t.ts) = 0 GROUP BY t.id, tags.tag, tags.q, v.total)
SELECT id, rank::INT AS rank, tag, score
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, tag) AS rank FROM s) r WHERE rank <= 3
"""
