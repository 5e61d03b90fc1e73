-- Every package with a counter row takes its readiness and generatedtime = now.
SELECT p.checkuppackage_id, p.user_id,
       CASE WHEN s.checkuppackage_id IS NULL THEN p.status
            WHEN s.matchedRules > s.generatedRules THEN 'inprocess' ELSE 'ready' END AS status,
       p.createby, p.createon,
       CASE WHEN s.checkuppackage_id IS NULL THEN p.generatedtime
            ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS generatedtime,
       p.revision, p.sysflag
FROM packages p LEFT JOIN stats s ON p.checkuppackage_id = s.checkuppackage_id
