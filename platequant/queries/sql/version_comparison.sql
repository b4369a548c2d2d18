SELECT plate_id, sample, o.status AS old_status, o.pct_ratio AS old_pct_ratio, n.status AS new_status,
       n.corr_pct_ratio AS new_pct_ratio, n.corr_pct_is AS new_pct_is,
       CASE WHEN o.status != 'OK' OR n.status != 'OK' THEN 'NOT_COMPARABLE'
            WHEN o.pct_ratio > 0 AND n.corr_pct_ratio > 0 THEN 'BOTH'
            WHEN o.pct_ratio > 0 THEN 'OLD_ONLY'
            WHEN n.corr_pct_ratio > 0 THEN 'NEW_ONLY'
            ELSE 'NEITHER' END AS outcome
FROM $uncorrected_summary o
JOIN $corrected_summary n USING (plate_id, sample)
