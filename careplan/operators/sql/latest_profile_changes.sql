-- The newest change of each member in the feed; ties go to the larger event id.
SELECT DISTINCT event_id, user_id, lastModifiedOn, received_at, source, age, height, weight, sex,
       career, sufferedDiseases, tags
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY lastModifiedOn DESC, event_id DESC) AS rn
      FROM profile_changes WHERE user_id IS NOT NULL AND lastModifiedOn IS NOT NULL)
WHERE rn = 1
