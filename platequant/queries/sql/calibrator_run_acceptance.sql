WITH used AS (SELECT * FROM $usable_results JOIN plates USING (plate_id)),
centred AS (
    SELECT *, corr_pct_is - median(corr_pct_is) OVER (PARTITION BY instrument_id, sample) AS deviation
    FROM used SEMI JOIN calibrators USING (sample)
),
scored AS (
    SELECT *, deviation / (1.483e0 * median(abs(deviation)) OVER series) AS z
    FROM centred
    WINDOW series AS (PARTITION BY instrument_id, sample)
    QUALIFY count(*) OVER series >= 5 AND median(abs(deviation)) OVER series > 0
),
recent AS (
    SELECT plate_id, z,
           list_reverse(list(z) OVER (PARTITION BY instrument_id, sample ORDER BY run_at, plate_id ROWS 9 PRECEDING)) AS zs
    FROM scored
),
broken AS (
    SELECT DISTINCT plate_id, rule, n
    FROM recent, (VALUES ('1_3s', 1, 3), ('2_2s', 2, 2), ('4_1s', 4, 1), ('10_x', 10, 0)) AS rules(rule, n, sds)
    WHERE len(zs) >= n AND (list_min(zs[:n]) > sds OR list_max(zs[:n]) < -sds)
)
SELECT plate_id, instrument_id, count(z) AS n_checks, max(abs(z)) AS max_abs_z, broken_rules,
       CASE WHEN broken_rules IS NOT NULL THEN 'REJECT' WHEN n_checks = 0 THEN 'UNCHECKED' ELSE 'ACCEPT' END AS verdict
FROM (SELECT DISTINCT plate_id, instrument_id FROM used)
LEFT JOIN recent USING (plate_id)
LEFT JOIN (SELECT plate_id, string_agg(rule, '|' ORDER BY n) AS broken_rules FROM broken GROUP BY ALL) USING (plate_id)
GROUP BY plate_id, instrument_id, broken_rules
