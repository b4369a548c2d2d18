-- Reads wells.
WITH tested AS $tested_wells,
pooled AS (SELECT *, 'Negative' AS control_name, 0.89e0 AS is_factor FROM $sample_sums)
SELECT plate_id, sample, first_row, n_kept, target_sum, corr_target, ref_sum, corr_pct_ratio, corr_pct_is,
       droplets_sum, status
FROM $background_correction
