SELECT plate_id, instrument_id, run_at, avg(conc) AS background
FROM $clean_readings
JOIN plates USING (plate_id)
WHERE channel = 'FAM' AND sample = 'Negative' AND conc IS NOT NULL
GROUP BY ALL
