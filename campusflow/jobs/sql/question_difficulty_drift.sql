-- Daily error rate per question and tenant and its change from the previous answered day.
WITH d AS (
  SELECT questionid, dn, dt, count(*) AS answers,
         count(*) FILTER (WHERE question_answer = 0) AS wrong
  FROM quiz_answer_log
  WHERE questionid IS NOT NULL AND question_answer IN (0, 1)
  GROUP BY questionid, dn, dt)
SELECT questionid, dn, dt, answers, wrong, wrong / answers AS rate,
       lag(wrong / answers) OVER (PARTITION BY questionid, dn ORDER BY dt) AS prev_rate,
       wrong / answers - lag(wrong / answers) OVER (PARTITION BY questionid, dn ORDER BY dt) AS delta
FROM d
