-- Clean registration table with the decoded channel.
SELECT
  CASE WHEN regexp_matches(trim(uid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(uid) AS BIGINT) END AS uid,
  appkey, appregurl, bdp_uuid, createtime, isranreg, regsource,
  CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App'
                 WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
  CASE WHEN regexp_matches(trim(websiteid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(websiteid) AS BIGINT) END AS websiteid,
  dt, dn
FROM member_reg_log
