-- Members present in the app registry.
SELECT u.user_id, u.user_id AS checkuppackage_id FROM users u
WHERE EXISTS (SELECT 1 FROM app_users a WHERE a.user_id = u.user_id)
