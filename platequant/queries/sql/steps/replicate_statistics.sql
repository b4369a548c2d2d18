-- Reads wells.
SELECT *, count(*) OVER g AS n_replicates, avg(pct_ratio) OVER g AS pct_mean,
       CASE WHEN count(*) OVER g = 1 THEN NULL
            WHEN min(pct_ratio) OVER g = max(pct_ratio) OVER g THEN 0
            ELSE stddev_samp(pct_ratio) OVER g END AS pct_sd
FROM wells
WINDOW g AS (PARTITION BY plate_id, sample)
