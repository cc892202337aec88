-- Orders paid more than once (distinct payment rows).
WITH p AS (SELECT DISTINCT * FROM course_pay_log)
SELECT orderid, dn, count(*) AS payments,
       CAST(sum(TRY_CAST(trim(paymoney) AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS total_paid,
       min(try_strptime(trim(createtime), '%Y-%m-%d %H:%M:%S')) AS first_pay_time,
       max(try_strptime(trim(createtime), '%Y-%m-%d %H:%M:%S')) AS last_pay_time
FROM p GROUP BY orderid, dn HAVING count(*) >= 2
