WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY plate_id ORDER BY first_row) AS first_rank,
           rank() OVER (PARTITION BY plate_id ORDER BY first_kept_row) AS second_rank
    FROM $corrected_summary
    JOIN (SELECT plate_id, sample, first_kept_row FROM $pooled_samples) USING (plate_id, sample)
    WHERE status != 'NO_CONTROL'
)
SELECT s.plate_id, s.sample, o.sample AS other_sample, s.ref_sum, o.ref_sum AS other_ref_sum, s.corr_pct_is,
       CASE WHEN o.ref_sum > 0 THEN s.corr_target / o.ref_sum * 100 * 0.89e0 END AS swapped_pct_is
FROM ranked s
JOIN ranked o ON o.plate_id = s.plate_id AND o.second_rank = s.first_rank
WHERE s.first_rank != s.second_rank
