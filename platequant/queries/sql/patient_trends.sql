SELECT sample, patient_id, collected_at, visit_no, pct_is, lag(pct_is) OVER history AS previous_pct_is,
       collected_at::DATE - (lag(collected_at) OVER history)::DATE AS days_since,
       min(pct_is) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest_pct_is,
       pct_is / nullif(previous_pct_is, 0) AS fold_change, pct_is / nullif(lowest_pct_is, 0) AS fold_over_lowest
FROM $visits
WINDOW history AS (PARTITION BY patient_id ORDER BY visit_no)
