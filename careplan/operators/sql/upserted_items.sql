-- The item table after inserting built items: new ids take the row with the smallest
-- subgroup and revision n; existing ids gain n revisions and return to pending.
WITH built AS (
  SELECT md5(r.user_id || '-' || s.examsolution_id) AS checkupitem_id,
         md5(r.rule_id || s.examsolution_id || coalesce(s.subgroup, '')) AS subgroup,
         e.name AS name, s.features, f.name AS frequency, 'ready' AS status, r.originate, r.description,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS generatedtime, 'robot' AS worker,
         'pending' AS sysflag, CAST(NULL AS VARCHAR) AS checkuppackage_id, r.user_id,
         r.concernedfactors AS concernedFactors, r.disease_name, r.riskType,
         s.examsolution_id AS solution_id, r.riskDefine, s.startage, s.endage
  FROM user_rules r
  JOIN solutions s ON s.examguideline_id = r.guideline_id AND s.riskType = r.riskType
  LEFT JOIN frequencies f ON s.examfrequency_id = f.examfrequency_id
  LEFT JOIN exam_items e ON s.examitem_id = e.examitem_id
  WHERE r.sysflag = 'toGenerate' AND r.status = 'match'),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY checkupitem_id) AS n,
         row_number() OVER (PARTITION BY checkupitem_id ORDER BY subgroup) AS rn
  FROM built)
SELECT i.checkupitem_id, i.subgroup, i.name, i.features, i.frequency, i.status, i.originate,
       i.description, i.generatedtime, i.worker,
       CAST(CASE WHEN b.n IS NULL THEN i.revision ELSE coalesce(i.revision, 0) + b.n END AS INTEGER) AS revision,
       CASE WHEN b.n IS NULL THEN i.sysflag ELSE 'pending' END AS sysflag,
       i.checkuppackage_id, i.user_id, i.concernedFactors, i.disease_name, i.riskType, i.solution_id,
       i.riskDefine, i.startage, i.endage
FROM checkup_items i LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) b ON i.checkupitem_id = b.checkupitem_id
UNION ALL
SELECT b.checkupitem_id, b.subgroup, b.name, b.features, b.frequency, b.status, b.originate,
       b.description, b.generatedtime, b.worker, CAST(b.n AS INTEGER), b.sysflag, b.checkuppackage_id,
       b.user_id, b.concernedFactors, b.disease_name, b.riskType, b.solution_id, b.riskDefine,
       b.startage, b.endage
FROM ranked b
WHERE b.rn = 1 AND b.checkupitem_id NOT IN (SELECT checkupitem_id FROM checkup_items)
