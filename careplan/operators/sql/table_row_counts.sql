-- Rows per table, repeated rows counted every time.
SELECT 'users' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'profile_changes', count(*) FROM profile_changes
UNION ALL SELECT 'user_rules', count(*) FROM user_rules
UNION ALL SELECT 'checkup_items', count(*) FROM checkup_items
UNION ALL SELECT 'packages', count(*) FROM packages
UNION ALL SELECT 'stats', count(*) FROM stats
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'guidelines', count(*) FROM guidelines
UNION ALL SELECT 'diseases', count(*) FROM diseases
UNION ALL SELECT 'solutions', count(*) FROM solutions
UNION ALL SELECT 'frequencies', count(*) FROM frequencies
UNION ALL SELECT 'exam_items', count(*) FROM exam_items
