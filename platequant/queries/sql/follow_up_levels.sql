-- The results that are forecast, with everything but the forecast.
SELECT sample, patient_id, log10(greatest(pct_is, 0.001)) AS actual_log,
       lag(actual_log) OVER (PARTITION BY patient_id ORDER BY visit_no) AS previous_log
FROM $visits
QUALIFY previous_log IS NOT NULL AND collected_at >= '2025-01-01'
