SELECT plate_id, sample,
       CASE WHEN o.status IS NULL THEN 'ADDED' WHEN n.status IS NULL THEN 'REMOVED' ELSE 'RECOMPUTED' END AS action,
       o.status AS old_status, o.corr_pct_is AS old_pct_is, n.status AS new_status, n.corr_pct_is AS new_pct_is
FROM $corrected_summary o
FULL JOIN $amended_summary n USING (plate_id, sample)
WHERE plate_id IN (SELECT plate_id FROM $valid_changes)
