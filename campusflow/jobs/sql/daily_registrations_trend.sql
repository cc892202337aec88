-- New members per tenant and day with the running total of distinct members.
WITH regs AS (
  SELECT TRY_CAST(trim(uid) AS BIGINT) AS uid, dt, dn FROM member_reg_log
  WHERE regexp_matches(trim(uid), '^[+-]?[0-9]+$')),
firsts AS (SELECT dn, min(dt) AS dt FROM regs GROUP BY uid, dn),
daily AS (SELECT dn, dt, count(*) AS registrations FROM regs GROUP BY dn, dt),
news AS (SELECT dn, dt, count(*) AS new_members FROM firsts GROUP BY dn, dt)
SELECT d.dn, d.dt, CAST(coalesce(n.new_members, 0) AS BIGINT) AS new_members, d.registrations,
       CAST(sum(coalesce(n.new_members, 0)) OVER (PARTITION BY d.dn ORDER BY d.dt) AS BIGINT) AS total_members
FROM daily d LEFT JOIN news n USING (dn, dt)
