WITH sheet AS (SELECT *, dye AS lane FROM $clean_readings)
SELECT * FROM $wells_by_position
