-- Error rate per knowledge point, day and tenant, through same-day point-question links.
WITH links AS (
  SELECT DISTINCT
    CASE WHEN trim(json_extract_string(j, '$.pointid')) IS NULL OR trim(json_extract_string(j, '$.pointid')) = '' THEN 0
         ELSE TRY_CAST(trim(json_extract_string(j, '$.pointid')) AS INTEGER) END::BIGINT AS pointid,
    CASE WHEN trim(json_extract_string(j, '$.questionid')) IS NULL OR trim(json_extract_string(j, '$.questionid')) = '' THEN 0
         ELSE TRY_CAST(trim(json_extract_string(j, '$.questionid')) AS INTEGER) END::BIGINT AS questionid,
    json_extract_string(j, '$.dt') AS dt, json_extract_string(j, '$.dn') AS dn
  FROM (SELECT log, CASE WHEN json_valid(trim(line)) THEN CASE WHEN json_type(trim(line)) = 'OBJECT' THEN trim(line) END END AS j FROM lookup_lines)
  WHERE log = 'qz_point_question' AND j IS NOT NULL),
a AS (SELECT * FROM quiz_answer_log WHERE question_answer IN (0, 1) AND questionid IS NOT NULL)
SELECT l.pointid, a.dt, a.dn, count(*) AS answers, count(*) FILTER (WHERE a.question_answer = 0) AS wrong,
       CAST(floor((200 * count(*) FILTER (WHERE a.question_answer = 0) + count(*)) / (2 * count(*))) * 0.01 AS DECIMAL(4,2)) AS rate
FROM a JOIN links l ON l.questionid = a.questionid AND l.dt = a.dt AND l.dn = a.dn
GROUP BY l.pointid, a.dt, a.dn
