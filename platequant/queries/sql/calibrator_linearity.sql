SELECT instrument_id, count(*) AS n_results, count(DISTINCT assigned_is) AS n_levels,
       covar_pop(x, y) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(y) < max(y) THEN pow(corr(x, y), 2) END AS r_squared
FROM (SELECT *, log10(assigned_is) AS x, log10(corr_pct_is) AS y FROM $calibrator_results)
GROUP BY instrument_id
HAVING n_results >= 3 AND n_levels >= 2
