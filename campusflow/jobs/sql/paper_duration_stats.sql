-- Count, mean, lower median and 90th percentile (value at position ceil(q*n)) of spend time.
WITH r AS (
  SELECT paperviewid, dn, spendtime,
         row_number() OVER (PARTITION BY paperviewid, dn ORDER BY spendtime) AS pos,
         count(*) OVER (PARTITION BY paperviewid, dn) AS n
  FROM quiz_answer_log WHERE spendtime IS NOT NULL)
SELECT paperviewid, dn, count(*) AS answers, avg(spendtime) AS mean_spend,
       max(spendtime) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS median_spend,
       max(spendtime) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_spend
FROM r GROUP BY paperviewid, dn
