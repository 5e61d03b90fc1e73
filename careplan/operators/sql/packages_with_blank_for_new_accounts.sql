-- The package table plus a blank pending package for each account without one.
SELECT * FROM packages
UNION ALL
SELECT DISTINCT a.user_id, a.user_id, 'pending', CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ),
       TIMESTAMPTZ '2025-01-01 00:00:00+00', 0, 'inprocess'
FROM app_users a
WHERE NOT EXISTS (SELECT 1 FROM packages p WHERE p.user_id = a.user_id)
  AND NOT EXISTS (SELECT 1 FROM packages p WHERE p.checkuppackage_id = a.user_id)
