-- Clean member payment table.
SELECT
  CASE WHEN regexp_matches(trim(uid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(uid) AS BIGINT) END AS uid,
  TRY_CAST(trim(paymoney) AS DECIMAL(18,4)) AS paymoney,
  CASE WHEN regexp_matches(trim(siteid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(siteid) AS BIGINT) END AS siteid,
  CASE WHEN regexp_matches(trim(vip_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(vip_id) AS BIGINT) END AS vip_id,
  dt, dn
FROM member_pay_log
