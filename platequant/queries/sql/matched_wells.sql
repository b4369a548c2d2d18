WITH firsts AS (
    SELECT * FROM $clean_readings
    WHERE well IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plate_id, well, dye ORDER BY row_no) = 1
)
SELECT plate_id, well,
       CASE WHEN f.row_no IS NULL THEN 'NO_FAM' WHEN h.row_no IS NULL THEN 'NO_HEX' ELSE 'PAIRED' END AS state,
       h.sample, f.conc AS target_conc, h.conc AS ref_conc, h.droplets,
       CASE WHEN state = 'PAIRED' THEN coalesce(f.conc / nullif(h.conc, 0) * 100 * 0.89e0, 0) END AS pct_is
FROM (SELECT * FROM firsts WHERE dye = 'HEX') h
FULL JOIN (SELECT * FROM firsts WHERE dye = 'FAM') f USING (plate_id, well)
