"""DuckDB statements of what the jobs over answering users return, over views named like the tables."""

from tessera.plans.posts_sql import _KEPT, _MENTIONS, USER_LANGUAGE_SCORES

EXPERTS_FOR_UNANSWERED = f"""
WITH p AS (SELECT k.id AS question_id, s.user_id, sum(s.total_score)::BIGINT AS points
           FROM ({_KEPT}) k JOIN ({_MENTIONS}) m ON m.id = k.id JOIN ({USER_LANGUAGE_SCORES}) s ON s.language = m.language
           WHERE k.id NOT IN (SELECT parent_id FROM answers WHERE parent_id IS NOT NULL) AND s.user_id IS DISTINCT FROM k.owner_user_id
           GROUP BY 1, 2)
SELECT question_id, rank::INT AS rank, user_id, points
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY points DESC, user_id) AS rank FROM p) r WHERE rank <= 2
"""
ANSWERER_RETENTION = """
WITH a AS (SELECT DISTINCT owner_user_id AS u, date_trunc('month', creation_date)::DATE AS m FROM answers WHERE owner_user_id IS NOT NULL),
c AS (SELECT u, min(m) AS c FROM a GROUP BY u),
n AS (SELECT c, date_diff('month', c, m) AS since, count(*) AS n FROM a JOIN c USING (u) GROUP BY 1, 2)
SELECT c AS cohort_month, since::INT AS months_since, n::BIGINT AS n_users, n / (SELECT count(*) FROM c c2 WHERE c2.c = n.c) AS share FROM n
"""
ANSWER_WAIT_CURVES = f"""
WITH e AS (SELECT max(d) AS e FROM (SELECT max(creation_date) AS d FROM questions UNION ALL SELECT max(creation_date) FROM answers) x),
f AS (SELECT parent_id, min(creation_date) AS f FROM answers GROUP BY 1),
w AS (SELECT m.language, f.f IS NOT NULL AS answered, greatest((epoch_us(coalesce(f.f, e.e)) - epoch_us(k.creation_date)) // 1000000, 0) AS t
      FROM ({_KEPT}) k JOIN ({_MENTIONS}) m ON m.id = k.id CROSS JOIN e LEFT JOIN f ON f.parent_id = k.id),
s AS (SELECT language, t, count(*) FILTER (WHERE answered) AS d, sum(count(*)) OVER (PARTITION BY language ORDER BY t DESC) AS n FROM w GROUP BY 1, 2),
h AS (SELECT unnest([1, 6, 24, 72, 168, 720]) AS hours)
SELECT l.language, h.hours::INT AS hours,
       1 - coalesce((SELECT product(1 - s.d / s.n) FROM s WHERE s.language = l.language AND s.t <= h.hours * 3600 AND s.d > 0), 1) AS share_answered,
       (SELECT count(*) FROM w WHERE w.language = l.language AND w.t > h.hours * 3600)::BIGINT AS n_open
FROM (SELECT DISTINCT language FROM w) l, h
"""
