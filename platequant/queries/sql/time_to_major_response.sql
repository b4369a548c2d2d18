WITH patients AS (
    SELECT year(min(collected_at)) AS cohort_year, bool_or(pct_is <= 0.1e0) AS responded,
           coalesce(min(collected_at) FILTER (pct_is <= 0.1e0), max(collected_at))::DATE
               - min(collected_at)::DATE AS day_no
    FROM $visits
    GROUP BY patient_id
    HAVING arg_min(pct_is, visit_no) > 0.1e0
),
outcomes AS (
    SELECT cohort_year, day_no,
           (sum(count(*)) OVER (PARTITION BY cohort_year ORDER BY day_no DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (responded) AS n_responded, count(*) FILTER (NOT responded) AS n_censored
    FROM patients
    GROUP BY cohort_year, day_no
)
SELECT *, 1 - product(1 - n_responded / n_at_risk) OVER (PARTITION BY cohort_year ORDER BY day_no) AS share_responded
FROM outcomes
