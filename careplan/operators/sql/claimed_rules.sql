-- Consumed matched rules handed on with sysflag toRelease.
SELECT * REPLACE (CASE WHEN sysflag = 'toGenerate' AND status = 'match' THEN 'toRelease' ELSE sysflag END AS sysflag)
FROM user_rules
