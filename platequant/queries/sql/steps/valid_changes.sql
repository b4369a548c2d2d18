SELECT DISTINCT * REPLACE (CASE WHEN isfinite(conc) THEN conc END AS conc)
FROM reading_changes
WHERE op IN ('upsert', 'delete')
