WITH seen AS (
    SELECT *, lead(pct_is) OVER history AS next_pct_is,
           coalesce(max(visit_no) FILTER (pct_is > 0.1e0)
                    OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS spell_start
    FROM $visits
    WINDOW history AS (PARTITION BY patient_id ORDER BY visit_no)
)
SELECT v.sample, v.patient_id, v.collected_at, v.pct_is, v.visit_no - v.spell_start AS n_in_response,
       s.collected_at AS response_since,
       CASE WHEN v.next_pct_is IS NULL THEN 'PENDING' WHEN v.next_pct_is > 0.1e0 THEN 'CONFIRMED'
            ELSE 'TRANSIENT' END AS state
FROM seen v
JOIN seen s ON s.patient_id = v.patient_id AND s.visit_no = v.spell_start
WHERE v.pct_is > 0.1e0 AND v.visit_no > v.spell_start
