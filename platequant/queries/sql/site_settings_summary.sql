WITH in_force AS (
    SELECT plate_id, s.*
    FROM plates
    JOIN instruments i USING (instrument_id)
    JOIN assay_settings s ON s.site = i.site AND valid_from <= run_at
    QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY valid_from DESC, setting_id DESC) = 1
),
constants AS (
    SELECT plate_id, setting_id, if(isfinite(is_factor), is_factor, 0.89e0) AS is_factor,
           if(isfinite(outlier_sds), outlier_sds, 2) AS k, coalesce(min_droplets, 12000) AS min_droplets,
           coalesce(control_name, 'Negative') AS control_name
    FROM (SELECT DISTINCT plate_id FROM readings)
    LEFT JOIN in_force USING (plate_id)
),
wells AS $dye_wells,
tested AS (
    SELECT *, pct_ratio = 0 OR coalesce(abs(pct_ratio - pct_mean) < k * pct_sd, false) AS kept
    FROM $replicate_statistics
    JOIN constants USING (plate_id)
),
lows AS (SELECT plate_id, sample, count(*) FILTER (kept AND droplets < min_droplets) AS n_low FROM tested GROUP BY ALL),
pooled AS (SELECT * FROM $sample_sums JOIN lows USING (plate_id, sample) JOIN constants USING (plate_id))
SELECT plate_id, sample, setting_id, n_kept, n_low, corr_target, corr_pct_is, status FROM $background_correction
