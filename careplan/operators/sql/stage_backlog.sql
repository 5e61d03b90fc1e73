-- Rows per status and flag of the work-queue tables; members by status alone.
SELECT 'user_rules' AS table_name, status, sysflag, count(*) AS rows FROM user_rules GROUP BY status, sysflag
UNION ALL
SELECT 'checkup_items', status, sysflag, count(*) FROM checkup_items GROUP BY status, sysflag
UNION ALL
SELECT 'packages', status, sysflag, count(*) FROM packages GROUP BY status, sysflag
UNION ALL
SELECT 'users', status, CAST(NULL AS VARCHAR), count(*) FROM users GROUP BY status
