WITH levels AS (
    SELECT instrument_id, run_at, plate_id, max(conc) AS level,
           row_number() OVER (PARTITION BY instrument_id ORDER BY run_at, plate_id) AS place,
           count(*) OVER (PARTITION BY instrument_id) AS last_place
    FROM $clean_readings
    JOIN plates USING (plate_id)
    WHERE channel = 'FAM' AND sample = 'NTC' AND conc IS NOT NULL
    GROUP BY instrument_id, run_at, plate_id
),
positives AS (
    SELECT *, place - row_number() OVER (PARTITION BY instrument_id ORDER BY place) AS episode
    FROM levels
    WHERE level > 0
)
SELECT instrument_id, arg_min(plate_id, place) AS first_plate_id, arg_max(plate_id, place) AS last_plate_id,
       min(run_at) AS started_at, max(run_at) AS ended_at, count(*) AS n_plates, max(level) AS peak_conc,
       bool_or(place = last_place) AS is_open
FROM positives
GROUP BY instrument_id, episode
HAVING count(*) >= 2
