-- Counters after adding each member's consumed matched rules to matchedRules.
WITH k AS (SELECT user_id, count(*) AS k FROM user_rules
           WHERE sysflag = 'toGenerate' AND status = 'match' GROUP BY user_id)
SELECT s.checkuppackage_id, CAST(s.matchedRules + coalesce(k.k, 0) AS INTEGER) AS matchedRules,
       s.generatedRules, s.status
FROM stats s LEFT JOIN k ON s.checkuppackage_id = k.user_id
UNION ALL
SELECT k.user_id, CAST(k.k AS INTEGER), 0, 'inprocess' FROM k
WHERE k.user_id NOT IN (SELECT checkuppackage_id FROM stats)
