SELECT CASE grouping(site, instrument_id, run_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'instrument' WHEN 3 THEN 'site' ELSE 'all' END AS rollup_level,
       site, instrument_id, run_month, count(DISTINCT plate_id) AS n_plates, count(*) AS n_wells,
       count(*) FILTER (outlier_well = 'Yes') / count(*) AS outlier_share,
       count(*) FILTER (droplets < 12000) / count(*) AS low_share, avg(droplets) AS mean_droplets
FROM $well_table
JOIN (SELECT *, strftime(run_at, '%Y-%m') AS run_month FROM $sited_plates) USING (plate_id)
GROUP BY ROLLUP (site, instrument_id, run_month)
HAVING count(*) > 0
