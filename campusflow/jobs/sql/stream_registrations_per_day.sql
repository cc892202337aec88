-- Registrations and distinct numeric member ids per day and tenant.
SELECT dt, dn, count(*) AS registrations,
       count(DISTINCT CASE WHEN regexp_matches(trim(uid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(uid) AS BIGINT) END) AS members
FROM member_reg_log GROUP BY dt, dn
