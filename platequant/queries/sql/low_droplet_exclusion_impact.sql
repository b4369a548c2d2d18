WITH paired AS $dye_wells,
wells AS (SELECT * FROM paired WHERE droplets IS NULL OR droplets >= 12000),
lows AS (SELECT plate_id, sample, count(*) FILTER (droplets < 12000) AS n_low FROM paired GROUP BY ALL)
SELECT plate_id, sample, n_low, a.status, a.corr_pct_is AS pct_is, b.status AS strict_status,
       b.corr_pct_is AS strict_pct_is
FROM $corrected_summary a
FULL JOIN $summary_of_wells b USING (plate_id, sample)
JOIN lows USING (plate_id, sample)
