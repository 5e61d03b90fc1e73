-- One summary per package: attached items, selected items and sorted distinct exam names.
SELECT p.checkuppackage_id, p.user_id, p.status,
       count(i.checkupitem_id) AS items,
       count(i.checkupitem_id) FILTER (WHERE i.status = '已选中') AS selected,
       coalesce(list_sort(list_distinct(list(i.name) FILTER (WHERE i.name IS NOT NULL))), []) AS exam_names
FROM packages p LEFT JOIN checkup_items i ON i.checkuppackage_id = p.checkuppackage_id
GROUP BY p.checkuppackage_id, p.user_id, p.status
