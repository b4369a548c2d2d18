SELECT plate_id, count(*) AS n_wells, count(*) FILTER (outlier_well = 'Yes') AS n_outliers,
       count(*) FILTER (droplets < 12000) AS n_low, median(droplets::DOUBLE) AS median_droplets,
       count(DISTINCT sample) AS n_samples,
       n_samples - count(DISTINCT sample) FILTER (outlier_well = '.') AS n_lost_samples,
       count(*) FILTER (sample = 'NTC' AND target_conc > 0) AS n_positive_blanks,
       bool_or(sample = 'Negative' AND outlier_well = '.') AS has_kept_control
FROM $well_table
GROUP BY plate_id
