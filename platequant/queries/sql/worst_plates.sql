WITH shares AS (
    SELECT site, year(run_at) AS run_year, plate_id, count(*) AS n_wells,
           count(*) FILTER (outlier_well = 'Yes' OR droplets < 12000) AS n_flagged, n_flagged / n_wells AS flagged_share
    FROM $well_table
    JOIN $sited_plates USING (plate_id)
    GROUP BY site, run_year, plate_id
)
SELECT site, run_year,
       row_number() OVER (PARTITION BY site, run_year ORDER BY flagged_share DESC, n_flagged DESC, plate_id) AS place,
       plate_id, n_wells, n_flagged, flagged_share
FROM shares
WHERE n_flagged > 0
QUALIFY place <= 10
