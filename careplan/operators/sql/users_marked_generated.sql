-- Members with a consumed matched rule stamped as generated.
WITH m AS (SELECT DISTINCT user_id FROM user_rules WHERE sysflag = 'toGenerate' AND status = 'match')
SELECT * REPLACE (
  CASE WHEN user_id IN (SELECT user_id FROM m) THEN 'generated' ELSE status END AS status,
  CASE WHEN user_id IN (SELECT user_id FROM m) THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
       ELSE lastGeneratedOn END AS lastGeneratedOn)
FROM users
