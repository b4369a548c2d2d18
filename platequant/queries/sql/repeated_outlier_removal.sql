WITH RECURSIVE paired AS $dye_wells,
trail AS (
    SELECT plate_id, row_no, sample, pct_ratio, 0::BIGINT AS test_no, true AS kept FROM paired
    UNION ALL
    SELECT * FROM (
        WITH wells AS (SELECT * EXCLUDE (kept) FROM trail WHERE kept)
        SELECT plate_id, row_no, sample, pct_ratio, test_no + 1, kept FROM $tested_wells
        QUALIFY NOT bool_and(kept) OVER (PARTITION BY plate_id, sample)
    )
)
SELECT plate_id, row_no, sample, pct_ratio, max(test_no) FILTER (NOT kept) AS removed_in_round FROM trail GROUP BY ALL
