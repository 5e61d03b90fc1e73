-- Counters after adding each member's consumed matched rules to generatedRules.
WITH k AS (SELECT user_id, count(*) AS k FROM user_rules
           WHERE sysflag = 'toGenerate' AND status = 'match' GROUP BY user_id)
SELECT s.checkuppackage_id, s.matchedRules,
       CAST(s.generatedRules + coalesce(k.k, 0) AS INTEGER) AS generatedRules, s.status
FROM stats s LEFT JOIN k ON s.checkuppackage_id = k.user_id
UNION ALL
SELECT k.user_id, 0, CAST(k.k AS INTEGER), 'inprocess' FROM k
WHERE k.user_id NOT IN (SELECT checkuppackage_id FROM stats)
