WITH m AS (SELECT CAST(trim(uid) AS BIGINT) AS uid, dn, min(dt) AS cohort FROM member_reg_log WHERE regexp_full_match(trim(uid), '[+-]?\d+') GROUP BY ALL),
last AS (SELECT max(dt) AS dt FROM member_pay_log),
p AS (SELECT m.cohort, m.dn, m.uid, greatest(0, date_diff('day', strptime(m.cohort, '%Y%m%d'), strptime(l.dt, '%Y%m%d'))) AS day_no,
             TRY_CAST(trim(l.paymoney) AS DECIMAL(18,4)) AS paid
      FROM member_pay_log l JOIN m ON TRY_CAST(trim(l.uid) AS BIGINT) = m.uid AND l.dn = m.dn WHERE TRY_CAST(trim(l.paymoney) AS DECIMAL(18,4)) IS NOT NULL),
c AS (SELECT cohort, dn, count(*) AS members FROM m GROUP BY ALL),
d AS (SELECT c.*, unnest(generate_series(0, greatest(0, date_diff('day', strptime(cohort, '%Y%m%d'), strptime(last.dt, '%Y%m%d'))))) AS day_no FROM c, last)
SELECT d.cohort, d.dn, CAST(d.day_no AS INT) AS day_no, d.members, count(DISTINCT p.uid) AS payers, CAST(coalesce(sum(p.paid), 0) AS DECIMAL(18,4)) AS revenue,
       CAST(floor(coalesce(sum(p.paid), 0) * 10000 * 2 / d.members / 2 + 0.5) / 10000 AS DECIMAL(18,4)) AS per_member
FROM d LEFT JOIN p ON p.cohort = d.cohort AND p.dn = d.dn AND p.day_no <= d.day_no
GROUP BY d.cohort, d.dn, d.day_no, d.members
