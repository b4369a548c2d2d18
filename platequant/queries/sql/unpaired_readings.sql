WITH sheet AS (SELECT * FROM $clean_readings WHERE dye IN ('FAM', 'HEX'))
SELECT * FROM (
    SELECT plate_id, row_no, well, sample, droplets, conc, dye = 'HEX' AS is_ref,
           CASE WHEN well IS NULL THEN 'UNNAMED'
                WHEN row_number() OVER (PARTITION BY plate_id, well, dye ORDER BY row_no) > 1 THEN 'READ_TWICE'
                WHEN NOT bool_or(dye = 'HEX') OVER (PARTITION BY plate_id, well) THEN 'NO_PARTNER'
                WHEN first(sample) OVER (PARTITION BY plate_id, well ORDER BY dye DESC, row_no) IS NULL
                THEN 'UNNAMED' END AS reason
    FROM sheet
)
WHERE reason IS NOT NULL
