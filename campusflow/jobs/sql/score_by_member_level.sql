-- Learners, answers and mean rounded score per tenant and member level.
WITH lv AS (
  SELECT TRY_CAST(trim(uid) AS BIGINT) AS userid, dn, min(memberlevel) AS memberlevel
  FROM member_log WHERE regexp_matches(trim(uid), '^[+-]?[0-9]+$') GROUP BY 1, 2),
a AS (SELECT userid, dn, TRY_CAST(trim(score) AS DECIMAL(10,1)) AS s FROM quiz_answer_log)
SELECT a.dn, lv.memberlevel, count(DISTINCT a.userid) AS learners, count(*) AS answers,
       CAST(CASE WHEN count(a.s) > 0 THEN
         floor((20 * sum(a.s) + count(a.s)) / (2 * count(a.s))) * 0.1 END AS DECIMAL(4,1)) AS avgscore
FROM a LEFT JOIN lv USING (userid, dn) GROUP BY a.dn, lv.memberlevel
