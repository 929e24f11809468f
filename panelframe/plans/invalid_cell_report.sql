-- Workbook cells that are not blank, not N and not numbers.
WITH wbk AS (
WITH workbook AS (
    SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(file_modified) OVER (PARTITION BY source_file) AS newest FROM sheet_rows
    ) WHERE file_modified = newest
    QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY file_modified) = 1
)
SELECT * FROM workbook
),
cells AS (UNPIVOT (SELECT p1, p2, p3, p4, p5, p6, p7, p8, p9, p10, p11, p12, p13, p14, p15, w, g, r, b, m, kuss, faces, interv FROM wbk) ON p1, p2, p3, p4, p5, p6, p7, p8, p9, p10, p11, p12, p13, p14, p15, w, g, r, b, m, kuss, faces, interv INTO NAME column_name VALUE raw_value)
SELECT column_name, raw_value, count(*) AS cells FROM cells
WHERE raw_value <> 'N' AND NOT regexp_matches(trim(raw_value), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
GROUP BY column_name, raw_value
