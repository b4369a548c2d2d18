WITH grid AS (
    SELECT plate_id, well, sample, conc, ascii(well) AS y, try_cast(well[2:] AS INT) AS x
    FROM $clean_readings
    WHERE channel = 'FAM' AND conc IS NOT NULL AND regexp_full_match(well, '[A-H](0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (PARTITION BY plate_id, well ORDER BY row_no) = 1
)
SELECT w.plate_id, w.well, w.sample, w.conc, count(*) OVER (PARTITION BY w.plate_id, w.well) AS n_sources,
       s.well AS source_well, s.sample AS source_sample, s.conc AS source_conc
FROM grid w
JOIN grid s ON s.plate_id = w.plate_id AND abs(s.x - w.x) + abs(s.y - w.y) = 1
WHERE w.sample IN ('Negative', 'NTC') AND w.conc > 0 AND s.conc >= 100
QUALIFY row_number() OVER (PARTITION BY w.plate_id, w.well ORDER BY s.conc DESC, s.well) = 1
