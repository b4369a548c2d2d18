WITH deciding AS (
    SELECT * FROM $valid_changes
    QUALIFY row_number() OVER (PARTITION BY plate_id, row_no ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT plate_id, row_no, well, sample, target, dye, conc, droplets, change_id FROM deciding WHERE op = 'upsert'
UNION ALL
SELECT plate_id, row_no, well, sample, target, dye, conc, droplets, NULL
FROM $clean_readings
ANTI JOIN deciding USING (plate_id, row_no)
