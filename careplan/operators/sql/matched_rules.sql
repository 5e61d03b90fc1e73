-- Rules flagged to generate with a match, with their descriptive columns.
SELECT rule_id, user_id, guideline_id, originate, description, concernedfactors AS concernedFactors,
       riskDefine, disease_name, riskType
FROM user_rules WHERE sysflag = 'toGenerate' AND status = 'match'
