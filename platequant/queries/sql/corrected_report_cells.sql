WITH summary AS $corrected_summary,
listed AS $well_table,
reported AS (
    SELECT plate_id, target_sum AS b
    FROM (SELECT DISTINCT plate_id FROM listed)
    LEFT JOIN (SELECT * FROM summary WHERE sample = 'Negative') USING (plate_id)
),
fixed (block, line, text) AS (
    VALUES (1, 2, ',SAMPLE,BCR-ABL1,corr.BCR-ABL1,ABL1,corr.%RATIO,corr.%IS,DROPLETS'),
           (3, 1, ' '), (3, 2, ' '), (3, 3, 'Detected Outlier Values + or -2 std:'),
           (3, 4, 'WELL,SAMPLE,BCR-ABL1,ABL1,%RATIO,%IS,DROPLETS,OUTLIERWELL'),
           (5, 1, ' '), (5, 2, ' '), (5, 3, 'Individual wells data:'),
           (5, 4, 'WELL,SAMPLE,BCR-ABL1,ABL1,%RATIO,%IS,DROPLETS,OUTLIERWELL,DROPLETS<12000'),
           (7, 1, ' '), (7, 2, ' '), (7, 3, 'v4'), (7, 4, 'Date and Time:,2026-01-01 00:00:00'),
           (7, 5, '%IS correction Parameter:0.89 ')
),
well_records AS (
    SELECT plate_id, row_no, outlier_well,
           [well, sample, NULL, NULL, NULL, NULL, NULL, outlier_well, if(low_droplets = '.', '.', NULL)] AS texts,
           [NULL, NULL, target_conc, ref_conc, pct_ratio, pct_is, droplets, NULL,
            if(low_droplets = '.', NULL, droplets)] AS numbers
    FROM listed
),
records (plate_id, block, line, texts, numbers) AS (
    SELECT plate_id, 1, 1, ['Summary Results:'], [NULL, NULL, NULL, b, NULL, NULL, 0.89e0] FROM reported
    UNION ALL
    SELECT plate_id, block, line, string_split(text, ','), [] FROM reported, fixed
    UNION ALL
    SELECT plate_id, 2, first_row,
           [NULL, sample, NULL, NULL, NULL, if(status = 'ND', 'ND', NULL), if(status = 'ND', 'ND', NULL)],
           [NULL, NULL, target_sum, corr_target, ref_sum, corr_pct_ratio, corr_pct_is, droplets_sum]
    FROM summary
    UNION ALL
    SELECT plate_id, 4, row_no, texts[:8], numbers[:8] FROM well_records WHERE outlier_well = 'Yes'
    UNION ALL
    SELECT plate_id, 6, row_no, texts, numbers FROM well_records
    UNION ALL
    SELECT plate_id, 8, 1, ['Negative control BCR-ABL1 background value:'], [b] FROM reported
)
SELECT * FROM $cells_of_records
