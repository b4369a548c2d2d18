WITH sheet AS (SELECT *, coalesce(channel IN ('FAM', 'HEX'), false) AS known FROM $clean_readings),
loaded AS (SELECT plate_id, count(*) AS n_loaded FROM readings GROUP BY plate_id),
unpaired AS (
    SELECT plate_id, well FROM sheet
    WHERE known AND well IS NOT NULL
    GROUP BY plate_id, well
    HAVING list(channel ORDER BY channel) != ['FAM', 'HEX']
),
counts AS (
    SELECT plate_id, count(*) AS n_rows, max(n_loaded) - count(*) AS n_repeats,
           count(*) FILTER (channel = 'FAM') AS n_fam,
           count(*) FILTER (channel = 'HEX') AS n_hex,
           count(*) FILTER (NOT known) AS n_other,
           count(*) FILTER (known AND (well IS NULL OR sample IS NULL)) AS n_unnamed,
           count(*) FILTER (known AND (conc IS NULL OR conc < 0)) AS n_bad_conc,
           count(DISTINCT unpaired.well) AS n_unpaired,
           count(*) FILTER (channel = 'HEX' AND sample = 'Negative') > 0 AS has_control
    FROM sheet
    JOIN loaded USING (plate_id)
    LEFT JOIN unpaired USING (plate_id, well)
    GROUP BY plate_id
)
SELECT *, CASE WHEN n_hex = 0 OR n_hex != n_fam OR n_unpaired > 0 THEN 'REJECT'
               WHEN NOT has_control OR n_other > 0 OR n_unnamed > 0 OR n_bad_conc > 0 THEN 'WARN'
               ELSE 'OK' END AS status
FROM counts
