WITH counted AS (
    SELECT *, avg(droplets) OVER (PARTITION BY plate_id) AS level
    FROM $clean_readings
    WHERE channel = 'HEX' AND droplets IS NOT NULL AND regexp_full_match(well, '[A-H](0[1-9]|1[0-2])')
)
SELECT instrument_id, well, count(*) AS n_readings, avg(droplets) AS mean_droplets,
       avg((droplets < 12000)::INT) AS low_share, avg(droplets / level) AS relative_yield
FROM counted
JOIN plates USING (plate_id)
WHERE level > 0
GROUP BY ALL
