-- Key and not-null violations per keyed table, check and column.
SELECT 'users' AS table_name, 'null_key' AS check_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS bad_rows FROM users
UNION ALL
SELECT 'users', 'duplicate_key', 'user_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'users', 'null_required', 'lastModifiedOn', count(*) FILTER (WHERE lastModifiedOn IS NULL) FROM users
UNION ALL
SELECT 'users', 'null_required', 'lastPreparedOn', count(*) FILTER (WHERE lastPreparedOn IS NULL) FROM users
UNION ALL
SELECT 'users', 'null_required', 'lastMatchedOn', count(*) FILTER (WHERE lastMatchedOn IS NULL) FROM users
UNION ALL
SELECT 'users', 'null_required', 'lastGeneratedOn', count(*) FILTER (WHERE lastGeneratedOn IS NULL) FROM users
UNION ALL
SELECT 'users', 'null_required', 'lastReleasedOn', count(*) FILTER (WHERE lastReleasedOn IS NULL) FROM users
UNION ALL
SELECT 'users', 'null_required', 'lastEvaluatedOn', count(*) FILTER (WHERE lastEvaluatedOn IS NULL) FROM users
UNION ALL
SELECT 'user_rules' AS table_name, 'null_key' AS check_name, 'rule_id' AS column_name, count(*) FILTER (WHERE rule_id IS NULL) AS bad_rows FROM user_rules
UNION ALL
SELECT 'user_rules', 'duplicate_key', 'rule_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM user_rules WHERE rule_id IS NOT NULL GROUP BY rule_id HAVING count(*) > 1)
UNION ALL
SELECT 'user_rules', 'null_required', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM user_rules
UNION ALL
SELECT 'user_rules', 'null_required', 'guideline_id', count(*) FILTER (WHERE guideline_id IS NULL) FROM user_rules
UNION ALL
SELECT 'user_rules', 'null_required', 'createdOn', count(*) FILTER (WHERE createdOn IS NULL) FROM user_rules
UNION ALL
SELECT 'user_rules', 'null_required', 'modifiedOn', count(*) FILTER (WHERE modifiedOn IS NULL) FROM user_rules
UNION ALL
SELECT 'checkup_items' AS table_name, 'null_key' AS check_name, 'checkupitem_id' AS column_name, count(*) FILTER (WHERE checkupitem_id IS NULL) AS bad_rows FROM checkup_items
UNION ALL
SELECT 'checkup_items', 'duplicate_key', 'checkupitem_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM checkup_items WHERE checkupitem_id IS NOT NULL GROUP BY checkupitem_id HAVING count(*) > 1)
UNION ALL
SELECT 'packages' AS table_name, 'null_key' AS check_name, 'checkuppackage_id' AS column_name, count(*) FILTER (WHERE checkuppackage_id IS NULL) AS bad_rows FROM packages
UNION ALL
SELECT 'packages', 'duplicate_key', 'checkuppackage_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM packages WHERE checkuppackage_id IS NOT NULL GROUP BY checkuppackage_id HAVING count(*) > 1)
UNION ALL
SELECT 'stats' AS table_name, 'null_key' AS check_name, 'checkuppackage_id' AS column_name, count(*) FILTER (WHERE checkuppackage_id IS NULL) AS bad_rows FROM stats
UNION ALL
SELECT 'stats', 'duplicate_key', 'checkuppackage_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stats WHERE checkuppackage_id IS NOT NULL GROUP BY checkuppackage_id HAVING count(*) > 1)
UNION ALL
SELECT 'stats', 'null_required', 'matchedRules', count(*) FILTER (WHERE matchedRules IS NULL) FROM stats
UNION ALL
SELECT 'stats', 'null_required', 'generatedRules', count(*) FILTER (WHERE generatedRules IS NULL) FROM stats
UNION ALL
SELECT 'stats', 'null_required', 'status', count(*) FILTER (WHERE status IS NULL) FROM stats
UNION ALL
SELECT 'app_users' AS table_name, 'null_key' AS check_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS bad_rows FROM app_users
UNION ALL
SELECT 'app_users', 'duplicate_key', 'user_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'guidelines' AS table_name, 'null_key' AS check_name, 'examguideline_id' AS column_name, count(*) FILTER (WHERE examguideline_id IS NULL) AS bad_rows FROM guidelines
UNION ALL
SELECT 'guidelines', 'duplicate_key', 'examguideline_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM guidelines WHERE examguideline_id IS NOT NULL GROUP BY examguideline_id HAVING count(*) > 1)
UNION ALL
SELECT 'diseases' AS table_name, 'null_key' AS check_name, 'disease_id' AS column_name, count(*) FILTER (WHERE disease_id IS NULL) AS bad_rows FROM diseases
UNION ALL
SELECT 'diseases', 'duplicate_key', 'disease_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM diseases WHERE disease_id IS NOT NULL GROUP BY disease_id HAVING count(*) > 1)
UNION ALL
SELECT 'solutions' AS table_name, 'null_key' AS check_name, 'examsolution_id' AS column_name, count(*) FILTER (WHERE examsolution_id IS NULL) AS bad_rows FROM solutions
UNION ALL
SELECT 'solutions', 'duplicate_key', 'examsolution_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM solutions WHERE examsolution_id IS NOT NULL GROUP BY examsolution_id HAVING count(*) > 1)
UNION ALL
SELECT 'frequencies' AS table_name, 'null_key' AS check_name, 'examfrequency_id' AS column_name, count(*) FILTER (WHERE examfrequency_id IS NULL) AS bad_rows FROM frequencies
UNION ALL
SELECT 'frequencies', 'duplicate_key', 'examfrequency_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM frequencies WHERE examfrequency_id IS NOT NULL GROUP BY examfrequency_id HAVING count(*) > 1)
UNION ALL
SELECT 'exam_items' AS table_name, 'null_key' AS check_name, 'examitem_id' AS column_name, count(*) FILTER (WHERE examitem_id IS NULL) AS bad_rows FROM exam_items
UNION ALL
SELECT 'exam_items', 'duplicate_key', 'examitem_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM exam_items WHERE examitem_id IS NOT NULL GROUP BY examitem_id HAVING count(*) > 1)
