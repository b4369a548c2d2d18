WITH sheet AS (SELECT *, target AS lane FROM $clean_readings)
SELECT * FROM $wells_by_position
