-- Pairs of questions answered by the same learners, and how much more often than by chance both are missed.
WITH seen AS (
  SELECT userid, dn, questionid, max(1 - question_answer) AS missed
  FROM quiz_answer_log WHERE question_answer IN (0, 1) AND questionid IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.dn, a.questionid AS question_a, b.questionid AS question_b, count(*) AS learners, sum(a.missed)::BIGINT AS missed_a,
         sum(b.missed)::BIGINT AS missed_b, sum(a.missed * b.missed)::BIGINT AS missed_both
  FROM seen a JOIN seen b ON a.userid IS NOT DISTINCT FROM b.userid AND a.dn IS NOT DISTINCT FROM b.dn AND a.questionid < b.questionid
  GROUP BY ALL)
SELECT *, missed_both * learners / nullif(missed_a * missed_b, 0)::DOUBLE AS lift FROM pairs
