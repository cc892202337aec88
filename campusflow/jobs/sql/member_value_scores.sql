WITH paid AS (SELECT TRY_CAST(trim(uid) AS BIGINT) AS uid, dn, dt, TRY_CAST(trim(paymoney) AS DECIMAL(18,4)) AS paymoney FROM member_pay_log),
m AS (SELECT uid, dn, max(dt) AS last_paid, count(DISTINCT dt) AS pay_days, CAST(sum(paymoney) AS DECIMAL(18,4)) AS revenue
      FROM paid WHERE uid IS NOT NULL AND paymoney IS NOT NULL GROUP BY uid, dn)
SELECT *, CAST(1 + 5 * (rank() OVER (PARTITION BY dn ORDER BY last_paid) - 1) // count(*) OVER (PARTITION BY dn) AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (PARTITION BY dn ORDER BY pay_days) - 1) // count(*) OVER (PARTITION BY dn) AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (PARTITION BY dn ORDER BY revenue) - 1) // count(*) OVER (PARTITION BY dn) AS INT) AS money
FROM m
