-- Rules flagged to match and still pending.
SELECT user_id, rule_id, ruleExpression FROM user_rules WHERE sysflag = 'toMatch' AND status = 'pending'
