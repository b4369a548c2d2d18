WITH sheet AS (SELECT *, channel AS lane FROM $clean_readings),
wells AS $wells_by_position
SELECT plate_id, sample, coalesce(strftime(run_at, '%Y-%m'), 'unknown') AS run_month,
       if(plate_id IN (SELECT plate_id FROM readings WHERE dye IS NOT NULL), 'current', 'old') AS export_form,
       n_kept, corr_target, ref_sum, corr_pct_is, status
FROM $summary_of_wells
LEFT JOIN plates USING (plate_id)
