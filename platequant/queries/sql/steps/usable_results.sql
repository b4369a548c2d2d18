SELECT * FROM $corrected_summary WHERE status = 'OK' AND ref_sum > 0
