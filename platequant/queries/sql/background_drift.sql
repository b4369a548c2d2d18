WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY run_at, plate_id) AS place FROM $plate_backgrounds
),
trail AS (
    SELECT *, background AS level FROM runs WHERE place = 1
    UNION ALL
    SELECT r.*, 0.2e0 * r.background + 0.8e0 * t.level
    FROM trail t
    JOIN runs r ON r.instrument_id = t.instrument_id AND r.place = t.place + 1
)
SELECT instrument_id, count(*) AS n_plates, arg_max(plate_id, place) AS last_plate_id,
       arg_max(background, place) AS last_background, arg_max(level, place) AS smoothed, max(level) AS peak_smoothed
FROM trail
GROUP BY instrument_id
