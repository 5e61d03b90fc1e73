-- Every member with a counter row stamped as released.
SELECT * REPLACE (
  CASE WHEN user_id IN (SELECT checkuppackage_id FROM stats) THEN 'released' ELSE status END AS status,
  CASE WHEN user_id IN (SELECT checkuppackage_id FROM stats) THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
       ELSE lastReleasedOn END AS lastReleasedOn)
FROM users
