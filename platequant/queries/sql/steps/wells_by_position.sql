-- Reads sheet, whose column lane names the channel.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY plate_id, lane ORDER BY row_no) AS ordinal FROM sheet
)
SELECT h.plate_id, h.row_no, h.well, h.sample, f.conc AS target_conc, h.conc AS ref_conc, h.droplets,
       f.row_no AS partner_row_no, f.well AS partner_well,
       if(isfinite(f.conc / nullif(h.conc, 0)), f.conc / h.conc, 0) AS ratio,
       ratio * 100 AS pct_ratio, pct_ratio * 0.89e0 AS pct_is
FROM numbered h
LEFT JOIN numbered f ON f.lane = 'FAM' AND f.plate_id = h.plate_id AND f.ordinal = h.ordinal
WHERE h.lane = 'HEX' AND h.sample IS NOT NULL
