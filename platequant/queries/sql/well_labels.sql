-- The wells that the rejection model scores, with everything but the score.
WITH latest AS (
    SELECT *, min(reviewed_at) OVER (PARTITION BY plate_id, well) AS first_judged_at FROM well_reviews
    QUALIFY row_number() OVER (PARTITION BY plate_id, well ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT plate_id, row_no, well, if(verdict IN ('accept', 'reject'), verdict, NULL) AS label,
       label IS NOT NULL AND first_judged_at >= '2025-01-01' AS held_out
FROM $well_table
LEFT JOIN latest USING (plate_id, well)
