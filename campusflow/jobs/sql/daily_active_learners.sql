-- Distinct learners and papers, and all answers, per day and tenant.
SELECT dt, dn, count(DISTINCT userid) AS learners, count(DISTINCT paperviewid) AS papers,
       count(*) AS answers
FROM quiz_answer_log GROUP BY dt, dn
