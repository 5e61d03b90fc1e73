-- Feed events that cannot apply: NULL member, NULL stamp, or a member the table lacks.
WITH c AS (SELECT DISTINCT * FROM profile_changes)
SELECT c.*,
       CASE WHEN c.user_id IS NULL THEN 'null_user'
            WHEN c.lastModifiedOn IS NULL THEN 'null_timestamp'
            ELSE 'unknown_member' END AS reason
FROM c LEFT JOIN users u ON c.user_id = u.user_id
WHERE c.user_id IS NULL OR c.lastModifiedOn IS NULL OR u.user_id IS NULL
