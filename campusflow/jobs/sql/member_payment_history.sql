-- Cumulative payment history from all matched payments, one version per paying day.
WITH vip AS (
  SELECT TRY_CAST(trim(json_extract_string(j, '$.vip_id')) AS BIGINT) AS vip_id,
         json_extract_string(j, '$.dn') AS dn,
         max(json_extract_string(j, '$.vip_level')) AS vip_level
  FROM (SELECT log, CASE WHEN json_valid(trim(line)) THEN CASE WHEN json_type(trim(line)) = 'OBJECT' THEN trim(line) END END AS j FROM lookup_lines)
  WHERE log = 'vip_level' AND j IS NOT NULL
    AND regexp_matches(trim(json_extract_string(j, '$.vip_id')), '^[+-]?[0-9]+$')
  GROUP BY 1, 2),
pay AS (
  SELECT TRY_CAST(trim(uid) AS BIGINT) AS uid, dn, dt,
         coalesce(TRY_CAST(trim(paymoney) AS DECIMAL(18,4)), 0) AS amount,
         CASE WHEN regexp_matches(trim(vip_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(vip_id) AS BIGINT) END AS vip_id
  FROM member_pay_log WHERE regexp_matches(trim(uid), '^[+-]?[0-9]+$')),
daily AS (
  SELECT pay.uid, pay.dn, pay.dt, sum(pay.amount) AS day_amount, max(vip.vip_level) AS vip_level
  FROM pay JOIN vip USING (vip_id, dn) GROUP BY pay.uid, pay.dn, pay.dt)
SELECT uid,
       CAST(sum(day_amount) OVER (PARTITION BY uid, dn ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS paymoney,
       vip_level, strftime(strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
       coalesce(strftime(strptime(lead(dt) OVER (PARTITION BY uid, dn ORDER BY dt), '%Y%m%d'), '%Y-%m-%d'), '9999-12-31') AS end_time,
       dn
FROM daily
