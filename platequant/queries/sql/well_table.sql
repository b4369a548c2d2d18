WITH wells AS $dye_wells
SELECT plate_id, row_no, well, sample, target_conc, ref_conc, pct_ratio, pct_is, droplets,
       CASE WHEN kept THEN '.' ELSE 'Yes' END AS outlier_well,
       CASE WHEN droplets < 12000 THEN droplets::VARCHAR ELSE '.' END AS low_droplets
FROM $tested_wells
