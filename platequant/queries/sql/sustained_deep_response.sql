WITH gaps AS (
    SELECT *, lead(collected_at::DATE) OVER (PARTITION BY patient_id ORDER BY visit_no) - collected_at::DATE AS gap
    FROM $visits
),
spells AS (
    SELECT * FROM gaps
    QUALIFY bool_and(pct_is <= 0.01e0 AND coalesce(gap, 0) <= 270) OVER (PARTITION BY patient_id ORDER BY visit_no DESC)
)
SELECT patient_id, count(*) AS n_results, min(collected_at) AS response_since, max(collected_at) AS last_collected_at,
       last_collected_at::DATE - response_since::DATE AS days_held, max(pct_is) AS highest_pct_is,
       days_held >= 730 AND n_results >= 4 AS is_sustained
FROM spells
GROUP BY patient_id
