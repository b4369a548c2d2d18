WITH wells AS $dye_wells
SELECT plate_id, row_no, well, sample, pct_ratio, n_replicates, pct_mean, 2 * pct_sd AS pct_band, NOT kept AS is_outlier
FROM $tested_wells
