SELECT instrument_id, time_bucket(INTERVAL 6 HOUR, read_at) - to_hours(hours_back) AS window_start,
       count(*) AS n_wells, count(*) FILTER (droplets < 12000) AS n_low, n_low / n_wells AS low_share,
       min(droplets) AS min_droplets
FROM $clean_readings
JOIN plates USING (plate_id), unnest([0, 6, 12, 18]) AS shifts (hours_back)
WHERE channel = 'HEX' AND read_at IS NOT NULL AND droplets IS NOT NULL
GROUP BY instrument_id, window_start
