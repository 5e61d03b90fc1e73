-- Changed members' packages set to pending; missing ones created by the robot at now.
WITH changed AS (SELECT user_id FROM users WHERE lastModifiedOn > lastEvaluatedOn)
SELECT p.* REPLACE (
  CASE WHEN p.checkuppackage_id IN (SELECT user_id FROM changed) THEN 'pending' ELSE p.status END AS status)
FROM packages p
UNION ALL
SELECT c.user_id, c.user_id, 'pending', 'robot', TIMESTAMPTZ '2025-01-01 00:00:00+00',
       CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM changed c WHERE c.user_id NOT IN (SELECT checkuppackage_id FROM packages)
