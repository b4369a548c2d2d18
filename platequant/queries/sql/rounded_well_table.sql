WITH wells AS $target_wells
SELECT plate_id, row_no, well, sample,
       try_cast(round_even(target_conc, 0) AS BIGINT) AS target_copies,
       try_cast(round_even(ref_conc, 0) AS BIGINT) AS ref_copies,
       round_even(ratio * 10000, 0) / 10000 AS ratio,
       round_even(pct_ratio * 10000, 0) / 10000 AS pct_ratio,
       droplets,
       CASE WHEN kept THEN '.' ELSE 'Yes' END AS outlier_well,
       CASE WHEN droplets < 12000 THEN droplets::VARCHAR ELSE '.' END AS low_droplets
FROM $tested_wells
