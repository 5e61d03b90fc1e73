-- Each published guideline as its high-risk and its low-risk rule.
WITH g AS (
  SELECT g.*, d.name AS disease_name
  FROM guidelines g LEFT JOIN diseases d ON g.disease_id = d.disease_id
  WHERE g.status = '已发布')
SELECT examguideline_id AS guideline_id, 'high' AS riskType, highriskdefine AS riskDefine,
       highriskexpression AS ruleExpression, originate, description, concernedfactors, disease_name
FROM g
UNION ALL
SELECT examguideline_id, 'low', lowriskdefine, lowriskexpression, originate, description,
       concernedfactors, disease_name
FROM g
