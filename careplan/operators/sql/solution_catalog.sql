-- Every exam solution with its frequency and exam item names.
SELECT s.*, f.name AS frequency, e.name AS examitem
FROM solutions s
LEFT JOIN frequencies f ON s.examfrequency_id = f.examfrequency_id
LEFT JOIN exam_items e ON s.examitem_id = e.examitem_id
