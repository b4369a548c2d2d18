WITH contents AS (
    SELECT plate_id, count(*) AS n_rows,
           list(struct_pack(row_no, well, sample, target, dye, conc, droplets) ORDER BY row_no) AS content
    FROM $clean_readings
    GROUP BY plate_id
)
SELECT unnest(list(plate_id)) AS plate_id, min(plate_id) AS first_plate_id, count(*) AS n_plates, n_rows
FROM contents
GROUP BY content, n_rows
HAVING count(*) > 1
