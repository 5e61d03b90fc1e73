-- The member table with the change feed applied: for each sent field the newest
-- applicable non-NULL value (newer than the member's stamp; ties to the larger event).
WITH c AS (
  SELECT DISTINCT p.* FROM profile_changes p JOIN users u ON p.user_id = u.user_id
  WHERE p.user_id IS NOT NULL AND p.lastModifiedOn IS NOT NULL AND p.lastModifiedOn > u.lastModifiedOn),
pick AS (
  SELECT user_id, max(lastModifiedOn) AS lastModifiedOn,
    arg_max(age, (lastModifiedOn, event_id)) FILTER (WHERE age IS NOT NULL) AS age,
    arg_max(height, (lastModifiedOn, event_id)) FILTER (WHERE height IS NOT NULL) AS height,
    arg_max(weight, (lastModifiedOn, event_id)) FILTER (WHERE weight IS NOT NULL) AS weight,
    arg_max(sex, (lastModifiedOn, event_id)) FILTER (WHERE sex IS NOT NULL) AS sex,
    arg_max(career, (lastModifiedOn, event_id)) FILTER (WHERE career IS NOT NULL) AS career,
    arg_max(sufferedDiseases, (lastModifiedOn, event_id)) FILTER (WHERE sufferedDiseases IS NOT NULL) AS sufferedDiseases,
    arg_max(tags, (lastModifiedOn, event_id)) FILTER (WHERE tags IS NOT NULL) AS tags
  FROM c GROUP BY user_id)
SELECT u.* REPLACE (
  coalesce(p.lastModifiedOn, u.lastModifiedOn) AS lastModifiedOn,
  coalesce(p.age, u.age) AS age, coalesce(p.height, u.height) AS height,
  coalesce(p.weight, u.weight) AS weight, coalesce(p.sex, u.sex) AS sex,
  coalesce(p.career, u.career) AS career, coalesce(p.sufferedDiseases, u.sufferedDiseases) AS sufferedDiseases,
  coalesce(p.tags, u.tags) AS tags)
FROM users u LEFT JOIN pick p ON u.user_id = p.user_id
