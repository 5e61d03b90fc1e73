-- The item table without any item owned by a changed member.
SELECT * FROM checkup_items
WHERE user_id IS NULL
   OR user_id NOT IN (SELECT user_id FROM users WHERE lastModifiedOn > lastEvaluatedOn)
