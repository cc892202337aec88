-- Cohorts by first answer day; retained when active again within seven days.
WITH days AS (SELECT DISTINCT userid, dn, strptime(dt, '%Y%m%d')::DATE AS d FROM quiz_answer_log),
f AS (SELECT userid, dn, min(d) AS first_d FROM days GROUP BY userid, dn),
k AS (
  SELECT f.userid, f.dn, f.first_d,
         bool_or(days.d > f.first_d AND days.d <= f.first_d + 7) AS kept
  FROM f JOIN days USING (userid, dn) GROUP BY f.userid, f.dn, f.first_d)
SELECT strftime(first_d, '%Y%m%d') AS first_dt, dn, count(*) AS cohort,
       count(*) FILTER (WHERE kept) AS retained,
       CAST(floor((200 * count(*) FILTER (WHERE kept) + count(*)) / (2 * count(*))) * 0.01 AS DECIMAL(4,2)) AS rate
FROM k GROUP BY first_d, dn
