-- Registered accounts that no package points at.
SELECT a.user_id, a.user_id AS checkuppackage_id FROM app_users a
WHERE NOT EXISTS (SELECT 1 FROM packages p WHERE p.user_id = a.user_id)
