-- Unselected items whose inclusive age range excludes their owner's current age.
SELECT i.checkupitem_id, i.user_id, u.age, i.startage, i.endage
FROM checkup_items i JOIN users u ON i.user_id = u.user_id
WHERE i.status IS NOT NULL AND i.status <> '已选中'
  AND coalesce(i.startage > u.age OR i.endage < u.age, false)
