-- Distinct cart rows whose order has no payment in the same tenant.
WITH c AS (SELECT DISTINCT * FROM cart_log)
SELECT orderid,
       CASE WHEN regexp_matches(trim(courseid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(courseid) AS BIGINT) END AS courseid,
       coursename, TRY_CAST(trim(sellmoney) AS DECIMAL(18,4)) AS sellmoney,
       try_strptime(trim(createtime), '%Y-%m-%d %H:%M:%S') AS createtime, dt, dn
FROM c WHERE NOT EXISTS (SELECT 1 FROM course_pay_log p WHERE p.orderid = c.orderid AND p.dn = c.dn)
