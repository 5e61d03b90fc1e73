-- Members whose profile changed after their last evaluation (strictly newer).
SELECT * FROM users WHERE lastModifiedOn > lastEvaluatedOn
