-- Distinct feed events stamped at or before their member's last evaluation.
WITH c AS (SELECT DISTINCT * FROM profile_changes
           WHERE user_id IS NOT NULL AND lastModifiedOn IS NOT NULL)
SELECT c.event_id, c.user_id, c.lastModifiedOn, c.received_at, u.lastEvaluatedOn,
       (epoch_us(c.received_at) - epoch_us(c.lastModifiedOn)) // 1000000 AS delay_seconds
FROM c JOIN users u ON c.user_id = u.user_id
WHERE c.lastModifiedOn <= u.lastEvaluatedOn
