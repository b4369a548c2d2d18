SELECT sample, patient_id, collected_at, pct_is,
       row_number() OVER (PARTITION BY patient_id ORDER BY collected_at, sample) AS visit_no
FROM $specimen_results
WHERE patient_id IS NOT NULL AND collected_at IS NOT NULL
