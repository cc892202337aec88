-- Payments on a later day than their order's first cart day.
WITH p AS (SELECT DISTINCT * FROM course_pay_log),
c AS (SELECT orderid, dn, min(dt) AS cart_dt FROM cart_log GROUP BY orderid, dn)
SELECT p.orderid, p.dn, c.cart_dt, p.dt AS pay_dt,
       CAST(date_diff('day', strptime(c.cart_dt, '%Y%m%d'), strptime(p.dt, '%Y%m%d')) AS INTEGER) AS days_late,
       TRY_CAST(trim(p.paymoney) AS DECIMAL(18,4)) AS paymoney
FROM p JOIN c USING (orderid, dn) WHERE p.dt > c.cart_dt
