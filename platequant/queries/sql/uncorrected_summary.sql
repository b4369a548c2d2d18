WITH wells AS $target_wells,
tested AS $tested_wells
SELECT plate_id, sample, row_number() OVER (PARTITION BY plate_id ORDER BY first_kept_row) AS sample_no,
       try_cast(trunc(target_sum) AS BIGINT) AS target_copies,
       try_cast(trunc(ref_sum) AS BIGINT) AS ref_copies,
       round_even(target_sum / nullif(ref_sum, 0) * 10000, 0) / 10000 AS ratio,
       round_even(target_sum / nullif(ref_sum, 0) * 100 * 10000, 0) / 10000 AS pct_ratio,
       droplets_sum,
       CASE WHEN ref_sum != 0 THEN 'OK' WHEN target_sum = 0 THEN 'UNDEFINED' ELSE 'ND' END AS status
FROM $sample_sums
