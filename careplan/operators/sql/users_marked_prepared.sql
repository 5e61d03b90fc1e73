-- Changed members stamped as prepared when at least one guideline is published.
WITH p AS (SELECT count(*) > 0 AS any_published FROM guidelines WHERE status = '已发布')
SELECT u.* REPLACE (
  CASE WHEN p.any_published AND u.lastModifiedOn > u.lastEvaluatedOn THEN 'prepared' ELSE u.status END AS status,
  CASE WHEN p.any_published AND u.lastModifiedOn > u.lastEvaluatedOn THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
       ELSE u.lastPreparedOn END AS lastPreparedOn)
FROM users u, p
