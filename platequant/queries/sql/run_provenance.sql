WITH wells AS $dye_wells
SELECT plate_id, 'v4' AS version, '2026-01-01 00:00:00' AS run_time, 0.89e0 AS is_factor,
       count(*) FILTER (sample = 'Negative') AS n_control,
       count(*) FILTER (sample = 'Negative' AND kept) AS n_control_kept,
       CASE WHEN n_control_kept > 0 THEN avg(target_conc) FILTER (sample = 'Negative') END AS background_mean,
       sum(coalesce(target_conc, 0)) FILTER (sample = 'Negative' AND kept) AS background_reported
FROM $tested_wells
GROUP BY plate_id
