"""Cross-plate analytics: calibration, quality control, method validation and patient follow-up."""
