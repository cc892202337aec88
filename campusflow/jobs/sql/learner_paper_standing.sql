WITH best AS (SELECT userid, paperviewid, dn, max(TRY_CAST(trim(score) AS DECIMAL(10,1))) AS best_score FROM quiz_answer_log
              WHERE TRY_CAST(trim(score) AS DECIMAL(10,1)) IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY paperviewid ORDER BY best_score DESC) AS rk, count(*) OVER (PARTITION BY paperviewid) AS takers,
                  rank() OVER (PARTITION BY paperviewid ORDER BY best_score) - 1 AS beaten FROM best)
SELECT userid, paperviewid, dn, best_score, CAST(rk AS INT) AS rk, takers,
       CAST(floor(beaten * 100.0 / nullif(takers - 1, 0) + 0.5) / 100 AS DECIMAL(4,2)) AS beaten_share
FROM ranked
