-- Reads pooled, which also gives each row's control_name and is_factor.
WITH differences AS (
    SELECT s.*, s.target_sum - s.n_kept * c.target_mean_all AS raw, CASE WHEN abs(raw) <= 1e-6 THEN 0 ELSE raw END AS d
    FROM pooled s
    LEFT JOIN pooled c ON c.plate_id = s.plate_id AND c.sample = s.control_name
)
SELECT *,
       CASE WHEN d IS NULL THEN 'NO_CONTROL' WHEN d > 0 AND ref_sum = 0 THEN 'ND' ELSE 'OK' END AS status,
       CASE WHEN d IS NOT NULL THEN greatest(d, 0) END AS corr_target,
       CASE WHEN status = 'OK' THEN greatest(coalesce(d / nullif(ref_sum, 0) * 100, 0), 0) END AS corr_pct_ratio,
       corr_pct_ratio * is_factor AS corr_pct_is
FROM differences
