-- Consumed matched rules paired with every solution of their guideline and risk level.
SELECT r.rule_id, r.user_id, r.guideline_id, r.riskType, r.originate, r.description,
       r.concernedfactors AS concernedFactors, r.riskDefine, r.disease_name, s.examsolution_id,
       s.subgroup, s.startage, s.endage, s.features, f.name AS frequency, e.name AS examitem
FROM user_rules r
JOIN solutions s ON s.examguideline_id = r.guideline_id AND s.riskType = r.riskType
LEFT JOIN frequencies f ON s.examfrequency_id = f.examfrequency_id
LEFT JOIN exam_items e ON s.examitem_id = e.examitem_id
WHERE r.sysflag = 'toGenerate' AND r.status = 'match'
