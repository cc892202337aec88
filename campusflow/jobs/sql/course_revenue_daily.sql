-- Paid revenue per course, payment day and tenant.
WITH p AS (SELECT DISTINCT * FROM course_pay_log),
oc AS (
  SELECT DISTINCT orderid, dn, TRY_CAST(trim(courseid) AS BIGINT) AS courseid FROM cart_log
  WHERE regexp_matches(trim(courseid), '^[+-]?[0-9]+$'))
SELECT oc.courseid, p.dt, p.dn, count(*) AS payments, count(DISTINCT p.orderid) AS orders,
       CAST(sum(TRY_CAST(trim(p.paymoney) AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS revenue
FROM p JOIN oc USING (orderid, dn) GROUP BY oc.courseid, p.dt, p.dn
