WITH sheet AS (SELECT *, dye AS lane FROM $merged_readings),
wells AS $wells_by_position
SELECT * FROM $summary_of_wells
