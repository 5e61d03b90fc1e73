-- Items of every counted member attached to the member's package and marked done.
SELECT * REPLACE (
  CASE WHEN user_id IN (SELECT checkuppackage_id FROM stats) THEN user_id ELSE checkuppackage_id END AS checkuppackage_id,
  CASE WHEN user_id IN (SELECT checkuppackage_id FROM stats) THEN 'done' ELSE sysflag END AS sysflag)
FROM checkup_items
