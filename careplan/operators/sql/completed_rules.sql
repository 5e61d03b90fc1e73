-- Consumed matched rules with at least one exam solution marked done.
SELECT r.* REPLACE (
  CASE WHEN r.sysflag = 'toGenerate' AND r.status = 'match'
            AND EXISTS (SELECT 1 FROM solutions s WHERE s.examguideline_id = r.guideline_id
                        AND s.riskType = r.riskType) THEN 'done' ELSE r.status END AS status)
FROM user_rules r
