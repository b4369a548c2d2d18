WITH wells AS $dye_wells,
tested AS $tested_wells
SELECT plate_id, sample, n_kept, first_kept_row, target_sum, ref_sum, droplets_sum, target_mean_all,
       target_sum / nullif(ref_sum, 0) * 100 AS pooled_pct, pooled_pct * 0.89e0 AS pooled_is
FROM $sample_sums
