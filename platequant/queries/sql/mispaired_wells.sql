WITH own AS (
    SELECT plate_id, well, conc AS own_target_conc FROM $clean_readings
    WHERE dye = 'FAM'
    QUALIFY row_number() OVER (PARTITION BY plate_id, well ORDER BY row_no) = 1
)
SELECT plate_id, row_no, well, sample,
       CASE WHEN partner_row_no IS NULL THEN 'NO_PARTNER' ELSE 'OTHER_WELL' END AS fault,
       partner_row_no, partner_well, target_conc, own_target_conc
FROM $dye_wells
LEFT JOIN own USING (plate_id, well)
WHERE partner_row_no IS NULL OR partner_well IS DISTINCT FROM well
