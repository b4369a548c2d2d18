WITH centred AS (
    SELECT plate_id, row_no, well, sample, count(*) OVER g AS n_replicates, pct_ratio,
           median(pct_ratio) OVER g AS median_pct
    FROM $dye_wells
    WINDOW g AS (PARTITION BY plate_id, sample)
),
scaled AS (SELECT *, median(abs(pct_ratio - median_pct)) OVER (PARTITION BY plate_id, sample) AS mad FROM centred)
SELECT *, 0.6745e0 * (pct_ratio - median_pct) / mad AS robust_z
FROM scaled
WHERE n_replicates >= 3 AND pct_ratio != 0 AND mad > 0 AND abs(robust_z) > 3.5
