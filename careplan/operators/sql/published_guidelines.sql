-- Guidelines whose status is exactly the published value.
SELECT * FROM guidelines WHERE status = '已发布'
