-- The exact counts that the sketches estimate.
SELECT site, coalesce(month, 'all') AS run_month, count(DISTINCT sample) AS n_specimens,
       count(DISTINCT patient_id) AS n_patients
FROM readings
JOIN specimens USING (sample)
JOIN (SELECT *, strftime(run_at, '%Y-%m') AS month FROM $sited_plates) USING (plate_id)
GROUP BY GROUPING SETS ((site, month), (site))
