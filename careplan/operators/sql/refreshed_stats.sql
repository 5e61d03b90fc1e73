-- Counter rows with their readiness written into status.
SELECT checkuppackage_id, matchedRules, generatedRules,
       CASE WHEN matchedRules > generatedRules THEN 'inprocess' ELSE 'ready' END AS status
FROM stats
