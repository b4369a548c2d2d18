WITH samples AS (
    SELECT plate_id, avg(pct_ratio) AS mean, stddev_samp(pct_ratio) / mean AS cv
    FROM $dye_wells
    GROUP BY plate_id, sample
    HAVING count(*) >= 3 AND mean > 0
)
SELECT instrument_id, floor(log10(mean))::BIGINT AS decade, count(*) AS n_groups,
       quantile_cont(cv, 0.5) AS median_cv, quantile_cont(cv, 0.9) AS p90_cv
FROM samples
JOIN plates USING (plate_id)
GROUP BY ALL
