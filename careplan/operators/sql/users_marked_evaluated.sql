-- Changed members stamped as evaluated at now.
SELECT * REPLACE (CASE WHEN lastModifiedOn > lastEvaluatedOn THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
                       ELSE lastEvaluatedOn END AS lastEvaluatedOn)
FROM users
