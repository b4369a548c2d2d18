WITH attempts AS (
    SELECT * FROM (SELECT DISTINCT plate_id, sample FROM readings WHERE dye = 'HEX')
    LEFT JOIN $corrected_summary USING (plate_id, sample)
)
SELECT sample, patient_id, count(*) OVER (PARTITION BY sample) AS n_attempts, plate_id, run_at,
       CASE WHEN status IS NULL THEN 'ALL_OUTLIERS'
            WHEN status = 'NO_CONTROL' THEN status
            ELSE 'NO_REFERENCE' END AS reason
FROM attempts
JOIN specimens USING (sample)
LEFT JOIN plates USING (plate_id)
WHERE sample NOT IN (SELECT sample FROM attempts WHERE status = 'OK' AND ref_sum > 0)
QUALIFY row_number() OVER (PARTITION BY sample ORDER BY run_at DESC NULLS LAST, plate_id DESC) = 1
