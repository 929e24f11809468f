-- Newest delivery of every workbook, each (source_file, row_no) once.
WITH workbook AS (
    SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(file_modified) OVER (PARTITION BY source_file) AS newest FROM sheet_rows
    ) WHERE file_modified = newest
    QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY file_modified) = 1
)
SELECT * FROM workbook
