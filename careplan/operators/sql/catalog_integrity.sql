-- One row per exam solution and problem found in the catalog.
SELECT examsolution_id, 'no_guideline' AS problem FROM solutions s
WHERE NOT EXISTS (SELECT 1 FROM guidelines g WHERE g.examguideline_id = s.examguideline_id)
UNION ALL
SELECT examsolution_id, 'no_frequency' FROM solutions s
WHERE NOT EXISTS (SELECT 1 FROM frequencies f WHERE f.examfrequency_id = s.examfrequency_id)
UNION ALL
SELECT examsolution_id, 'no_exam_item' FROM solutions s
WHERE NOT EXISTS (SELECT 1 FROM exam_items e WHERE e.examitem_id = s.examitem_id)
UNION ALL
SELECT examsolution_id, 'no_risk_type' FROM solutions WHERE riskType IS NULL OR riskType NOT IN ('high', 'low')
UNION ALL
SELECT examsolution_id, 'empty_age_range' FROM solutions WHERE startage > endage
