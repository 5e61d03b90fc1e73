-- Readiness of every counter row: in process while matched rules exceed generated ones.
SELECT checkuppackage_id AS user_id, checkuppackage_id,
       CASE WHEN matchedRules > generatedRules THEN 'inprocess' ELSE 'ready' END AS status
FROM stats
