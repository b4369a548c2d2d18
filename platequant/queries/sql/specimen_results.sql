SELECT sample, patient_id, collected_at, plate_id, count(*) OVER (PARTITION BY sample) AS n_results,
       corr_pct_is AS pct_is,
       CASE WHEN pct_is = 0 THEN 'UNDETECTED' WHEN pct_is <= 0.0032e0 THEN 'MR4.5' WHEN pct_is <= 0.01e0 THEN 'MR4'
            WHEN pct_is <= 0.1e0 THEN 'MR3' WHEN pct_is <= 1 THEN 'MR2' WHEN pct_is <= 10 THEN 'MR1'
            ELSE 'NONE' END AS response_level
FROM $usable_results
JOIN specimens USING (sample)
LEFT JOIN plates USING (plate_id)
QUALIFY row_number() OVER (PARTITION BY sample ORDER BY run_at DESC NULLS LAST, plate_id DESC) = 1
