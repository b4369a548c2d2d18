-- Reads records, which gives each record's texts and numbers as lists by cell.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY plate_id ORDER BY block, line) AS record_no FROM records
)
SELECT plate_id, record_no, cell_no, nullif(texts[cell_no], '') AS cell_text, numbers[cell_no] AS cell_number
FROM numbered, range(1, 10) AS cells (cell_no)
WHERE cell_text IS NOT NULL OR cell_number IS NOT NULL
