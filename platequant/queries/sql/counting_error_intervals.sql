WITH merged AS (
    SELECT plate_id, sample, count(*) AS n_wells, sum(droplets)::BIGINT AS n,
           sum(droplets * exp(-target_conc * 0.00085e0)) / n AS qt,
           sum(droplets * exp(-ref_conc * 0.00085e0)) / n AS qr
    FROM $well_table
    WHERE outlier_well = '.' AND droplets > 0 AND target_conc >= 0 AND ref_conc >= 0
    GROUP BY plate_id, sample
),
estimated AS (
    SELECT *, 0 - ln(nullif(qt, 0)) AS lt, 0 - ln(nullif(qr, 0)) AS lr, 100 * lt / nullif(lr, 0) AS merged_pct,
           CASE WHEN merged_pct > 0
                THEN exp(1.96 * sqrt((1 - qt) / (n * qt * lt * lt) + (1 - qr) / (n * qr * lr * lr))) END AS margin
    FROM merged
)
SELECT plate_id, sample, n_wells, n AS droplets_sum, merged_pct, merged_pct / margin AS pct_low,
       merged_pct * margin AS pct_high
FROM estimated
