-- Items with a status other than selected, with their owner's age (NULL when no owner).
SELECT i.checkupitem_id, i.user_id, i.startage, i.endage, u.age
FROM checkup_items i LEFT JOIN users u ON i.user_id = u.user_id
WHERE i.status IS NOT NULL AND i.status <> '已选中'
