-- Distinct answer rows over all sixteen columns.
SELECT DISTINCT * FROM quiz_answer_log
