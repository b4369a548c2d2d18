WITH days AS (
    SELECT *, date_diff('day', (min(collected_at) OVER (PARTITION BY patient_id))::DATE, collected_at::DATE) AS day_no
    FROM $visits
),
due AS (
    SELECT patient_id, max(day_no) AS last_day, unnest([3, 6, 12])::BIGINT AS milestone_month,
           unnest([91, 182, 365]) AS due_day, unnest([10e0, 1e0, 0.1e0]) AS goal, unnest([NULL, 10e0, 1e0]) AS failure
    FROM days
    GROUP BY patient_id
)
SELECT due.patient_id, milestone_month, sample, day_no, pct_is,
       CASE WHEN sample IS NULL THEN if(last_day > due_day, 'MISSED', 'NO_FOLLOW_UP')
            WHEN pct_is <= goal THEN 'OPTIMAL' WHEN pct_is > failure THEN 'FAILURE' ELSE 'WARNING' END AS grade
FROM due
LEFT JOIN days ON days.patient_id = due.patient_id AND abs(day_no - due_day) <= 45
QUALIFY row_number() OVER (
    PARTITION BY due.patient_id, milestone_month ORDER BY abs(day_no - due_day), collected_at DESC, sample DESC
) = 1
