-- Every guideline with the name of its disease, NULL when none matches.
SELECT g.*, d.name AS disease_name
FROM guidelines g LEFT JOIN diseases d ON g.disease_id = d.disease_id
