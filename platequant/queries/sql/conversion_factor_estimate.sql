SELECT site, year(run_at) AS run_year, count(*) AS n_results, exp(avg(x)) AS is_factor,
       is_factor / exp(1.96 * stddev_samp(x)) AS agreement_low,
       is_factor * exp(1.96 * stddev_samp(x)) AS agreement_high,
       is_factor / 0.89e0 AS fold_from_default
FROM (SELECT *, ln(assigned_is / corr_pct_ratio) AS x FROM $calibrator_results)
GROUP BY site, run_year
