-- Clean answer fact: NULL integers as 0, score rounded half up to one decimal.
SELECT coalesce(userid, 0) AS userid, coalesce(paperviewid, 0) AS paperviewid,
       coalesce(chapterid, 0) AS chapterid, coalesce(sitecourseid, 0) AS sitecourseid,
       coalesce(questionid, 0) AS questionid, coalesce(majorid, 0) AS majorid,
       useranswer, istrue, lasttime, opertype, coalesce(paperid, 0) AS paperid,
       coalesce(spendtime, 0) AS spendtime, TRY_CAST(trim(score) AS DECIMAL(10,1)) AS score,
       coalesce(question_answer, 0) AS question_answer, dt, dn
FROM quiz_answer_log
