SELECT * EXCLUDE (low_droplets) FROM $well_table WHERE outlier_well = 'Yes'
