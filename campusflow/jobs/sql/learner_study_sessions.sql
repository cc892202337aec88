WITH a AS (SELECT DISTINCT * FROM quiz_answer_log),
t AS (SELECT *, CAST(trim(lasttime) AS TIMESTAMP) AS t FROM a WHERE regexp_full_match(trim(lasttime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM t WINDOW w AS (PARTITION BY userid, dn ORDER BY t)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY userid, dn ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT userid, dn, min(t) AS session_start, max(t) AS session_end, count(*) AS answers,
       count(*) FILTER (question_answer = 1) AS right_answers, count(DISTINCT paperviewid) AS papers
FROM s GROUP BY userid, dn, session
