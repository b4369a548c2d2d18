SELECT * EXCLUDE (partner_row_no, partner_well) FROM $dye_wells
