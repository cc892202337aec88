WITH a AS (SELECT userid, dn, questionid, question_answer AS y FROM quiz_answer_log WHERE questionid IS NOT NULL AND question_answer IN (0, 1)),
l AS (SELECT userid, dn, count(*) AS n, sum(y) AS r FROM a GROUP BY ALL),
q AS (SELECT userid, dn, questionid, count(*) AS n, sum(y) AS r FROM a GROUP BY ALL),
x AS (SELECT a.questionid, a.dn, a.y, (l.r - q.r) / (l.n - q.n) AS rest
      FROM a JOIN l USING (userid, dn) JOIN q USING (userid, dn, questionid) WHERE l.n > q.n)
SELECT questionid, dn, count(*) AS answers, avg(y) AS right_share,
       CASE WHEN min(y) < max(y) AND min(rest) < max(rest) THEN round(corr(y, rest), 6) END AS discrimination
FROM x GROUP BY questionid, dn
