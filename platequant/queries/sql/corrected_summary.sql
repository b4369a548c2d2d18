WITH wells AS $dye_wells
SELECT * FROM $summary_of_wells
