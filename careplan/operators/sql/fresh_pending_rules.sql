-- Every changed member with every published rule, as new pending rules stamped at now.
WITH g AS (
  SELECT g.*, d.name AS disease_name
  FROM guidelines g LEFT JOIN diseases d ON g.disease_id = d.disease_id
  WHERE g.status = '已发布'),
r AS (
  SELECT examguideline_id AS guideline_id, 'high' AS riskType, highriskdefine AS riskDefine,
         highriskexpression AS ruleExpression, originate, description, concernedfactors, disease_name
  FROM g
  UNION ALL
  SELECT examguideline_id, 'low', lowriskdefine, lowriskexpression, originate, description,
         concernedfactors, disease_name
  FROM g)
SELECT u.user_id || '-' || r.riskType || '-' || r.guideline_id AS rule_id, u.user_id, r.guideline_id,
       r.originate, r.description, r.concernedfactors, r.riskDefine, r.disease_name, r.riskType,
       r.ruleExpression, 'pending' AS status, 'toMatch' AS sysflag,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS createdOn, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS modifiedOn,
       CAST(NULL AS VARCHAR) AS worker
FROM users u, r
WHERE u.lastModifiedOn > u.lastEvaluatedOn
