WITH known AS (SELECT sample FROM specimens UNION SELECT sample FROM calibrators UNION VALUES ('Negative'), ('NTC')),
used AS (SELECT sample, count(DISTINCT plate_id) AS n_plates FROM readings WHERE sample IS NOT NULL GROUP BY sample)
SELECT u.sample, if(count(k.sample) > 0, 'NEAR_MATCH', 'UNKNOWN') AS status, min(k.sample) AS suggestion, n_plates
FROM used u
LEFT JOIN known k ON translate(trim(k.sample, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                   = translate(trim(u.sample, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE u.sample NOT IN (SELECT sample FROM known)
GROUP BY u.sample, n_plates
UNION ALL
SELECT sample, 'NOT_RUN', NULL, 0 FROM specimens ANTI JOIN used USING (sample)
