WITH firsts AS (
    SELECT * FROM $clean_readings
    WHERE well IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plate_id, well, dye ORDER BY row_no) = 1
),
wells AS (
    SELECT h.plate_id, h.row_no, h.sample, h.droplets, f.conc AS target_conc, h.conc AS ref_conc,
           if(isfinite(f.conc / nullif(h.conc, 0)), f.conc / h.conc, 0) * 100 AS pct_ratio
    FROM firsts h
    LEFT JOIN firsts f ON f.dye = 'FAM' AND f.plate_id = h.plate_id AND f.well = h.well
    WHERE h.dye = 'HEX' AND h.sample IS NOT NULL
)
SELECT * FROM $summary_of_wells
