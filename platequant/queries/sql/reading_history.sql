WITH edits AS $valid_changes,
entries AS (
    SELECT * FROM edits
    UNION ALL BY NAME
    SELECT *, 'stored' AS op FROM $clean_readings SEMI JOIN edits USING (plate_id, row_no)
),
spans AS (
    SELECT *, lead(changed_at) OVER history AS valid_to, lead(op) OVER history AS ended_by
    FROM entries
    WINDOW history AS (PARTITION BY plate_id, row_no ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT plate_id, row_no,
       row_number() OVER (PARTITION BY plate_id, row_no ORDER BY changed_at NULLS FIRST, change_id) AS version_no,
       change_id, changed_at AS valid_from, valid_to, ended_by, sample, conc, droplets
FROM spans
WHERE op != 'delete'
