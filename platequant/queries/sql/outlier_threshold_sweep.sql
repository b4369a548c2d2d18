WITH wells AS $dye_wells,
trials AS (
    SELECT k::DOUBLE AS k, plate_id, sample, n_replicates,
           count(*) FILTER (pct_ratio != 0 AND NOT coalesce(abs(pct_ratio - pct_mean) < k * pct_sd, false)) AS n
    FROM $replicate_statistics, unnest([1.75, 2, 2.25, 2.5, 3]) AS widths (k)
    GROUP BY ALL
)
SELECT k, n_replicates, count(*) AS n_groups, sum(n)::BIGINT AS n_outliers, count(*) FILTER (n > 0) AS n_groups_hit,
       count(*) FILTER (n = n_replicates) AS n_groups_lost
FROM trials
GROUP BY k, n_replicates
