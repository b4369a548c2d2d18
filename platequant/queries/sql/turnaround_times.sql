WITH first_runs AS (
    SELECT *, floor(epoch(run_at - collected_at)) / 3600 AS hours
    FROM $usable_results
    JOIN specimens USING (sample)
    JOIN $sited_plates USING (plate_id)
    QUALIFY row_number() OVER (PARTITION BY sample ORDER BY run_at, plate_id) = 1
)
SELECT site, strftime(run_at, '%Y-%m') AS run_month, count(*) AS n_specimens,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM first_runs
WHERE collected_at <= run_at
GROUP BY ALL
