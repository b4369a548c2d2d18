SELECT *, CASE WHEN pct_is > 0 AND previous_pct_is > 0 THEN pct_is / previous_pct_is END AS fold_change,
       (pct_is > 0) = (previous_pct_is > 0) AS same_call
FROM (
    SELECT sample, plate_id, lag(plate_id) OVER runs AS previous_plate_id, corr_pct_is AS pct_is,
           lag(corr_pct_is) OVER runs AS previous_pct_is
    FROM $usable_results
    JOIN specimens USING (sample)
    LEFT JOIN plates USING (plate_id)
    WINDOW runs AS (PARTITION BY sample ORDER BY run_at NULLS FIRST, plate_id)
)
WHERE previous_plate_id IS NOT NULL
