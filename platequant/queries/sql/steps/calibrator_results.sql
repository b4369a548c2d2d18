SELECT *
FROM $usable_results
JOIN calibrators USING (sample)
JOIN $sited_plates USING (plate_id)
WHERE corr_pct_is > 0 AND isfinite(assigned_is) AND assigned_is > 0
