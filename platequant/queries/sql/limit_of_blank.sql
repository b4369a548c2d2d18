WITH controls AS (
    SELECT lot, plate_id, conc,
           100 * count(*) OVER (PARTITION BY lot ORDER BY conc)
               >= 95 * count(*) OVER (PARTITION BY lot) AS is_high_enough
    FROM $clean_readings
    JOIN plates USING (plate_id)
    WHERE channel = 'FAM' AND sample = 'Negative' AND conc IS NOT NULL AND lot IS NOT NULL
)
SELECT lot, count(DISTINCT plate_id) AS n_plates, count(*) AS n_readings, avg((conc > 0)::INT) AS positive_share,
       avg(conc) AS mean_conc, min(conc) FILTER (is_high_enough) AS blank_limit
FROM controls
GROUP BY lot
