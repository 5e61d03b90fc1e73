-- The item table without unselected items whose age range excludes the owner's age.
SELECT i.* FROM checkup_items i
WHERE i.checkupitem_id NOT IN (
  SELECT i2.checkupitem_id FROM checkup_items i2 JOIN users u ON i2.user_id = u.user_id
  WHERE i2.status IS NOT NULL AND i2.status <> '已选中'
    AND coalesce(i2.startage > u.age OR i2.endage < u.age, false))
