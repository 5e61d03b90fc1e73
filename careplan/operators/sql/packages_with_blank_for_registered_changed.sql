-- The package table plus a blank package for each changed, registered member without one.
SELECT * FROM packages
UNION ALL
SELECT u.user_id, u.user_id, 'pending', CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ),
       TIMESTAMPTZ '2025-01-01 00:00:00+00', 0, 'inprocess'
FROM users u
WHERE u.lastModifiedOn > u.lastEvaluatedOn
  AND EXISTS (SELECT 1 FROM app_users a WHERE a.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM packages p WHERE p.checkuppackage_id = u.user_id)
