-- Published risk levels with an expression but no exam solution attached.
WITH levels AS (
  SELECT examguideline_id AS guideline_id, 'high' AS riskType, highriskexpression AS ruleExpression
  FROM guidelines WHERE status = '已发布'
  UNION ALL
  SELECT examguideline_id, 'low', lowriskexpression FROM guidelines WHERE status = '已发布')
SELECT l.guideline_id, l.riskType, l.ruleExpression FROM levels l
WHERE l.ruleExpression IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM solutions s WHERE s.examguideline_id = l.guideline_id
                  AND s.riskType = l.riskType)
