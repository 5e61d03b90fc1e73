-- Stored rules whose guideline is missing, unpublished, or holds a different expression.
SELECT r.rule_id, r.user_id, r.guideline_id, r.riskType, r.ruleExpression AS stored_expression,
       CASE r.riskType WHEN 'high' THEN g.highriskexpression WHEN 'low' THEN g.lowriskexpression END
         AS catalog_expression,
       CASE WHEN g.examguideline_id IS NULL THEN 'missing'
            WHEN g.status IS DISTINCT FROM '已发布' THEN 'unpublished'
            ELSE 'changed' END AS reason
FROM user_rules r LEFT JOIN guidelines g ON g.examguideline_id = r.guideline_id
WHERE g.examguideline_id IS NULL OR g.status IS DISTINCT FROM '已发布'
   OR r.ruleExpression IS DISTINCT FROM
      (CASE r.riskType WHEN 'high' THEN g.highriskexpression WHEN 'low' THEN g.lowriskexpression END)
