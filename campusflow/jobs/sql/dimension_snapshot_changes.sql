WITH o AS (SELECT log, line::JSON AS j FROM lookup_lines WHERE log LIKE 'qz_%' AND json_valid(line) AND json_type(line) = 'OBJECT'),
i AS (SELECT log, j->>'dn' AS dn, j->>'dt' AS dt,
        CASE log WHEN 'qz_point_question' THEN (j->>'pointid') || '/' || (j->>'questionid') WHEN 'qz_center_paper' THEN (j->>'paperviewid') || '/' || (j->>'centerid')
          WHEN 'qz_course_edusubject' THEN j->>'courseeduid' WHEN 'qz_chapter_list' THEN j->>'chapterlistid' WHEN 'qz_site_course' THEN j->>'sitecourseid'
          WHEN 'qz_website' THEN j->>'siteid' WHEN 'qz_paper_view' THEN j->>'paperviewid' WHEN 'qz_question_type' THEN j->>'quesviewtype'
          ELSE j->>(substr(log, 4) || 'id') END AS item,
        list_sort([k || '=' || (j->>k) FOR k IN json_keys(j) IF k NOT IN ('dt', 'creator', 'createtime') AND (j->>k) IS NOT NULL]) AS content FROM o),
s AS (SELECT log, dn, dt, item, list_sort(list(DISTINCT content)) AS content FROM i WHERE item IS NOT NULL AND dn IS NOT NULL AND dt IS NOT NULL GROUP BY ALL),
d AS (SELECT log, dn, dt, lag(dt) OVER (PARTITION BY log, dn ORDER BY dt) AS before FROM (SELECT DISTINCT log, dn, dt FROM s)),
now AS (SELECT s.* FROM s JOIN d USING (log, dn, dt) WHERE before IS NOT NULL),
old AS (SELECT s.log, s.dn, d.dt, s.item, s.content FROM s JOIN d ON s.log = d.log AND s.dn = d.dn AND s.dt = d.before)
SELECT log, item, dn, dt, CASE WHEN old.content IS NULL THEN 'added' WHEN now.content IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM now FULL JOIN old USING (log, dn, dt, item) WHERE now.content IS DISTINCT FROM old.content
