-- State rows whose owner is set but is no member, per table.
SELECT 'user_rules' AS table_name, count(*) AS orphan_rows, count(DISTINCT user_id) AS orphan_owners
FROM user_rules WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'checkup_items', count(*), count(DISTINCT user_id)
FROM checkup_items WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'packages', count(*), count(DISTINCT user_id)
FROM packages WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'stats', count(*), count(DISTINCT checkuppackage_id)
FROM stats WHERE checkuppackage_id IS NOT NULL AND checkuppackage_id NOT IN (SELECT user_id FROM users)
