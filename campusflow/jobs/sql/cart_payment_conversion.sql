-- Ordered carts per course, day and tenant, and how many were paid that day or later.
WITH c AS (
  SELECT DISTINCT CASE WHEN regexp_matches(trim(courseid), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(trim(courseid) AS BIGINT) END AS courseid, dt, dn, orderid
  FROM (SELECT DISTINCT * FROM cart_log)),
p AS (SELECT DISTINCT orderid, dn, dt FROM course_pay_log),
f AS (
  SELECT c.courseid, c.dt, c.dn, c.orderid,
         EXISTS (SELECT 1 FROM p WHERE p.orderid = c.orderid AND p.dn = c.dn AND p.dt = c.dt) AS same,
         EXISTS (SELECT 1 FROM p WHERE p.orderid = c.orderid AND p.dn = c.dn AND p.dt >= c.dt) AS anyday
  FROM c)
SELECT courseid, dt, dn, count(*) AS orders, count(*) FILTER (WHERE same) AS paid_same_day,
       count(*) FILTER (WHERE anyday) AS paid_any_day,
       CAST(floor((200 * count(*) FILTER (WHERE anyday) + count(*)) / (2 * count(*))) * 0.01 AS DECIMAL(4,2)) AS rate
FROM f GROUP BY courseid, dt, dn
