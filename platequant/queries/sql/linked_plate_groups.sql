WITH RECURSIVE uses AS (SELECT DISTINCT plate_id, sample FROM readings SEMI JOIN specimens USING (sample)),
links AS (SELECT DISTINCT a.plate_id, b.plate_id AS neighbour FROM uses a JOIN uses b USING (sample)),
reached (plate_id, group_plate_id) USING KEY (plate_id) AS (
    SELECT DISTINCT plate_id, plate_id FROM readings
    UNION ALL
    SELECT neighbour, min(r.group_plate_id)
    FROM reached r
    JOIN links USING (plate_id)
    JOIN recurring.reached so_far ON so_far.plate_id = neighbour
    WHERE r.group_plate_id < so_far.group_plate_id
    GROUP BY neighbour
),
sizes AS (
    SELECT group_plate_id, count(DISTINCT plate_id) AS n_plates, count(DISTINCT sample) AS n_specimens
    FROM reached
    LEFT JOIN uses USING (plate_id)
    GROUP BY group_plate_id
)
SELECT plate_id, group_plate_id, n_plates, n_specimens FROM reached JOIN sizes USING (group_plate_id)
