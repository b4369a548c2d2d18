WITH edits AS $valid_changes,
instants AS (
    SELECT plate_id, '-infinity'::TIMESTAMP AS instant FROM readings
    UNION
    SELECT plate_id, changed_at FROM edits
),
states AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY plate_id, instant) AS state_id, plate_id, instant,
           lead(instant) OVER (PARTITION BY plate_id ORDER BY instant) AS next_instant
    FROM instants
),
events AS (
    SELECT * FROM edits
    UNION ALL BY NAME
    SELECT *, 'upsert' AS op, '-infinity'::TIMESTAMP AS changed_at FROM $clean_readings
),
sheet AS (
    SELECT state_id AS plate_id, row_no, well, sample, conc, droplets, dye AS lane
    FROM states
    JOIN events ON events.plate_id = states.plate_id AND changed_at <= instant
    QUALIFY op = 'upsert'
        AND row_number() OVER (PARTITION BY state_id, row_no ORDER BY changed_at DESC, change_id DESC) = 1
),
wells AS $wells_by_position,
compared AS (
    SELECT states.*, sample, n_kept, corr_pct_is, status, lag(corr_pct_is) OVER in_time AS old_pct_is,
           lag((state_id + 1, n_kept, status)) OVER in_time = (state_id, n_kept, status) AS is_alike
    FROM $summary_of_wells results
    JOIN states ON state_id = results.plate_id
    WINDOW in_time AS (PARTITION BY states.plate_id, sample ORDER BY state_id)
),
versioned AS (
    SELECT *, count(*) FILTER (WHERE (is_alike AND (
                  old_pct_is IS NOT DISTINCT FROM corr_pct_is
                  OR abs(old_pct_is - corr_pct_is) <= 1e-9 * greatest(old_pct_is, corr_pct_is)
              )) IS NOT TRUE) OVER (PARTITION BY plate_id, sample ORDER BY state_id) AS version_no
    FROM compared
)
SELECT plate_id, sample, version_no, nullif(min(instant), '-infinity') AS valid_from,
       last(next_instant ORDER BY state_id) AS valid_to, first(n_kept ORDER BY state_id) AS n_kept,
       first(corr_pct_is ORDER BY state_id) AS corr_pct_is, first(status ORDER BY state_id) AS status
FROM versioned
GROUP BY plate_id, sample, version_no
