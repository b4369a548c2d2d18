WITH levels AS (
    SELECT lot, assigned_is, count(*) AS n_results, count(*) FILTER (corr_pct_is > 0) AS n_detected
    FROM $usable_results
    JOIN calibrators USING (sample)
    JOIN plates USING (plate_id)
    WHERE isfinite(assigned_is) AND assigned_is > 0 AND lot IS NOT NULL
    GROUP BY lot, assigned_is
),
judged AS (
    SELECT *, max(assigned_is) FILTER (100 * n_detected < 95 * n_results) OVER (PARTITION BY lot) AS highest_missed
    FROM levels
)
SELECT lot, assigned_is, n_results, n_detected, n_detected / n_results AS detected_share,
       min(assigned_is) FILTER (assigned_is > coalesce(highest_missed, 0) AND n_results >= 20)
           OVER (PARTITION BY lot) AS detection_limit
FROM judged
