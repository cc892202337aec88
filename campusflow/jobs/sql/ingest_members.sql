-- Clean member table: typed ids and money, masked name, phone and password.
SELECT
  CASE WHEN regexp_matches(trim(uid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(uid) AS BIGINT) END AS uid,
  CASE WHEN regexp_matches(trim(ad_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ad_id) AS BIGINT) END AS ad_id,
  birthday, email,
  CASE WHEN length(fullname) > 0 THEN substring(fullname, 1, 1) || 'xx' END AS fullname,
  iconurl, lastlogin, mailaddr, memberlevel, '******' AS password,
  TRY_CAST(trim(paymoney) AS DECIMAL(18,4)) AS paymoney,
  CASE WHEN length(phone) >= 11 THEN substring(phone, 1, 3) || '******' || substring(phone, 8, 4) END AS phone,
  qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
FROM member_log
