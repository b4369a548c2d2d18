-- Reads wells.
SELECT *, pct_ratio = 0
          OR coalesce(pct_ratio > pct_mean - 2 * pct_sd AND pct_ratio < pct_mean + 2 * pct_sd, false) AS kept
FROM $replicate_statistics
