WITH mispaired AS MATERIALIZED $mispaired_wells,
blanks AS (
    SELECT plate_id, max(conc) AS level, lag(max(conc)) OVER runs AS before, lead(max(conc)) OVER runs AS after
    FROM $clean_readings
    JOIN plates USING (plate_id)
    WHERE channel = 'FAM' AND sample = 'NTC' AND conc IS NOT NULL
    GROUP BY instrument_id, run_at, plate_id
    WINDOW runs AS (PARTITION BY instrument_id ORDER BY run_at, plate_id)
),
audited AS MATERIALIZED (
    SELECT plate_id, sample, corr_pct_is, concat_ws('|',
        CASE WHEN EXISTS (FROM mispaired m WHERE m.plate_id = r.plate_id AND m.sample IN (r.sample, 'Negative'))
             THEN 'MISPAIRED' END,
        CASE WHEN plate_id IN (SELECT plate_id FROM blanks WHERE level > 0 AND (before > 0 OR after > 0))
             THEN 'CONTAMINATION' END,
        CASE WHEN plate_id IN (SELECT plate_id FROM $background_control_chart WHERE state = 'HIGH')
             THEN 'BACKGROUND' END,
        CASE WHEN plate_id IN (SELECT plate_id FROM $calibrator_run_acceptance WHERE verdict = 'REJECT')
             THEN 'CALIBRATOR' END) AS reasons
    FROM $usable_results r
),
sound AS (
    SELECT sample, plate_id AS new_plate_id, corr_pct_is AS new_pct_is,
           CASE WHEN new_pct_is = 0 THEN 'UNDETECTED' WHEN new_pct_is <= 0.0032e0 THEN 'MR4.5'
                WHEN new_pct_is <= 0.01e0 THEN 'MR4' WHEN new_pct_is <= 0.1e0 THEN 'MR3'
                WHEN new_pct_is <= 1 THEN 'MR2' WHEN new_pct_is <= 10 THEN 'MR1' ELSE 'NONE' END AS new_response_level
    FROM audited
    LEFT JOIN plates USING (plate_id)
    WHERE reasons = ''
    QUALIFY row_number() OVER (PARTITION BY sample ORDER BY run_at DESC NULLS LAST, plate_id DESC) = 1
)
SELECT sample, patient_id, plate_id, pct_is, response_level, reasons, new_plate_id, new_pct_is, new_response_level,
       CASE WHEN new_plate_id IS NULL THEN 'RETEST'
            WHEN new_response_level = response_level THEN 'CONFIRM' ELSE 'AMEND' END AS action
FROM $specimen_results
JOIN audited USING (plate_id, sample)
LEFT JOIN sound USING (sample)
WHERE reasons <> ''
