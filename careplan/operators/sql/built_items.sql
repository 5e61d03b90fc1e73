-- One pending checkup item per consumed matched rule and exam solution.
SELECT md5(r.user_id || '-' || s.examsolution_id) AS checkupitem_id,
       md5(r.rule_id || s.examsolution_id || coalesce(s.subgroup, '')) AS subgroup,
       e.name AS name, s.features, f.name AS frequency, 'ready' AS status, r.originate, r.description,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS generatedtime, 'robot' AS worker, 1 AS revision,
       'pending' AS sysflag, CAST(NULL AS VARCHAR) AS checkuppackage_id, r.user_id,
       r.concernedfactors AS concernedFactors, r.disease_name, r.riskType,
       s.examsolution_id AS solution_id, r.riskDefine, s.startage, s.endage
FROM user_rules r
JOIN solutions s ON s.examguideline_id = r.guideline_id AND s.riskType = r.riskType
LEFT JOIN frequencies f ON s.examfrequency_id = f.examfrequency_id
LEFT JOIN exam_items e ON s.examitem_id = e.examitem_id
WHERE r.sysflag = 'toGenerate' AND r.status = 'match'
