-- Reads tested.
SELECT plate_id, sample, min(row_no) AS first_row, min(row_no) FILTER (kept) AS first_kept_row,
       count(*) FILTER (kept) AS n_kept,
       coalesce(sum(target_conc) FILTER (kept), 0) AS target_sum,
       coalesce(sum(ref_conc) FILTER (kept), 0) AS ref_sum,
       coalesce(sum(droplets) FILTER (kept), 0)::BIGINT AS droplets_sum,
       avg(target_conc) AS target_mean_all
FROM tested
GROUP BY plate_id, sample
HAVING bool_or(kept)
