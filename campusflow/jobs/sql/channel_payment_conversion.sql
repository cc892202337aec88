-- Members per tenant and first-registration channel, and the share that ever paid.
WITH regs AS (
  SELECT TRY_CAST(trim(uid) AS BIGINT) AS uid, dn, createtime, bdp_uuid,
         CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App'
                        WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename
  FROM member_reg_log WHERE regexp_matches(trim(uid), '^[+-]?[0-9]+$')),
firsts AS (
  SELECT uid, dn, arg_min(regsourcename, (createtime IS NULL, createtime, bdp_uuid, regsourcename)) AS regsourcename
  FROM regs GROUP BY uid, dn),
payers AS (
  SELECT DISTINCT TRY_CAST(trim(uid) AS BIGINT) AS uid, dn FROM member_pay_log
  WHERE regexp_matches(trim(uid), '^[+-]?[0-9]+$') AND TRY_CAST(trim(paymoney) AS DECIMAL(18,4)) > 0)
SELECT f.dn, f.regsourcename, count(*) AS members, count(p.uid) AS payers,
       CAST(floor((200 * count(p.uid) + count(*)) / (2 * count(*))) * 0.01 AS DECIMAL(4,2)) AS rate
FROM firsts f LEFT JOIN payers p USING (uid, dn) GROUP BY f.dn, f.regsourcename
