WITH compared AS (
    SELECT *, count(*) OVER earlier AS n_prior,
           CASE WHEN n_prior >= 5 THEN avg(background) OVER earlier END AS prior_mean,
           CASE WHEN n_prior >= 5 THEN stddev_samp(background) OVER earlier END AS prior_sd
    FROM $plate_backgrounds
    WINDOW earlier AS (PARTITION BY instrument_id ORDER BY run_at, plate_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN n_prior < 5 THEN 'NEW'
               WHEN background > prior_mean + 3 * prior_sd THEN 'HIGH'
               WHEN background > prior_mean + 2 * prior_sd THEN 'WARN'
               ELSE 'OK' END AS state
FROM compared
