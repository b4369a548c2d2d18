WITH listed AS $rounded_well_table,
infinities AS (
    WITH wells AS $target_wells, tested AS $tested_wells
    SELECT plate_id, sample, if(target_sum < 0, '-inf', 'inf') AS infinite FROM $sample_sums
),
summary AS (
    SELECT *, CASE status WHEN 'ND' THEN infinite WHEN 'UNDEFINED' THEN 'nan' END AS no_ratio
    FROM $uncorrected_summary JOIN infinities USING (plate_id, sample)
),
fixed (block, line, text) AS (
    VALUES (1, 1, 'Summary Results:'),
           (1, 2, 'SAMPLE_NO,SAMPLE_ID,BCR_ABL1_COPIES,ABL1_COPIES,RATIO,%_RATIO,DROPLETS_SUM'),
           (3, 1, ' '), (3, 2, ' '), (3, 3, 'Detected Outlier Values + or -2 std:'),
           (3, 4, 'WELL,SAMPLE_ID,BCR_ABL1,ABL1,RATIO,%_RATIO,DROPLETS,OUTLIER_WELL'),
           (5, 1, ' '), (5, 2, ' '), (5, 3, 'Individual wells data:'),
           (5, 4, 'WELL,SAMPLE_ID,BCR_ABL1,ABL1,RATIO,%_RATIO,DROPLETS,OUTLIER_WELL,DROPLETS<12000'),
           (7, 1, ' '), (7, 2, ' '), (7, 3, 'Date and Time:'), (7, 4, 'v3.1,2026-01-01 00:00:00')
),
well_records AS (
    SELECT plate_id, row_no, outlier_well,
           [well, sample, NULL, NULL, NULL, NULL, NULL, outlier_well, if(low_droplets = '.', '.', NULL)] AS texts,
           [NULL, NULL, target_copies, ref_copies, ratio, pct_ratio, droplets, NULL,
            if(low_droplets = '.', NULL, droplets)] AS numbers
    FROM listed
),
records (plate_id, block, line, texts, numbers) AS (
    SELECT plate_id, 2, sample_no, [NULL, sample, NULL, NULL, no_ratio, no_ratio],
           [sample_no, NULL, target_copies, ref_copies, ratio, pct_ratio, droplets_sum]
    FROM summary
    UNION ALL
    SELECT plate_id, block, line, string_split(text, ','), [] FROM (SELECT DISTINCT plate_id FROM listed), fixed
    UNION ALL
    SELECT plate_id, 4, row_no, texts[:8], numbers[:8] FROM well_records WHERE outlier_well = 'Yes'
    UNION ALL
    SELECT plate_id, 6, row_no, texts, numbers FROM well_records
)
SELECT * FROM $cells_of_records
