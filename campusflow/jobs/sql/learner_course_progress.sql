WITH o AS (SELECT log, line::JSON AS j FROM lookup_lines WHERE log IN ('qz_point', 'qz_point_question') AND json_valid(line) AND json_type(line) = 'OBJECT'),
v AS (SELECT log, TRY_CAST(j->>'pointid' AS BIGINT) AS pointid, TRY_CAST(j->>'courseid' AS BIGINT) AS courseid,
             TRY_CAST(j->>'questionid' AS BIGINT) AS questionid, j->>'dt' AS dt, j->>'dn' AS dn FROM o),
c AS (SELECT DISTINCT p.courseid, l.questionid, p.dn FROM v p JOIN v l USING (pointid, dt, dn)
      WHERE p.log = 'qz_point' AND l.log = 'qz_point_question' AND p.courseid IS NOT NULL AND l.questionid IS NOT NULL),
n AS (SELECT courseid, dn, count(*) AS questions FROM c GROUP BY ALL),
a AS (SELECT userid, dn, courseid, count(DISTINCT questionid) AS answered, count(DISTINCT questionid) FILTER (question_answer = 1) AS mastered
      FROM quiz_answer_log JOIN c USING (questionid, dn) GROUP BY ALL)
SELECT userid, dn, courseid, questions, answered, mastered, CAST(floor((200 * mastered + questions) / (2 * questions)) * 0.01 AS DECIMAL(4,2)) AS progress
FROM a JOIN n USING (courseid, dn)
