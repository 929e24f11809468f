-- For each PPMD item value (null included), in how many item columns it occurs.
WITH workbook AS (
    SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(file_modified) OVER (PARTITION BY source_file) AS newest FROM sheet_rows
    ) WHERE file_modified = newest
    QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY file_modified) = 1
),
nonempty AS (
    SELECT * FROM workbook
    WHERE NOT (reaI_ID IS NULL AND Pseudo IS NULL AND p1 IS NULL AND p2 IS NULL AND p3 IS NULL AND p4 IS NULL AND p5 IS NULL AND p6 IS NULL AND p7 IS NULL AND p8 IS NULL AND p9 IS NULL AND p10 IS NULL AND p11 IS NULL AND p12 IS NULL AND p13 IS NULL AND p14 IS NULL AND p15 IS NULL AND w IS NULL AND g IS NULL AND r IS NULL AND b IS NULL AND m IS NULL AND kuss IS NULL AND faces IS NULL AND interv IS NULL)
      AND Pseudo IS NOT NULL AND reaI_ID IS NOT NULL
),
numbered AS (
    SELECT Pseudo AS pseudo_id, reaI_ID AS real_id,
        row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS time,
        CASE WHEN p1 IS NULL THEN 0 WHEN p1 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p1) AS DOUBLE)) AS INTEGER) END AS p1,
        CASE WHEN p2 IS NULL THEN 0 WHEN p2 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p2) AS DOUBLE)) AS INTEGER) END AS p2,
        CASE WHEN p3 IS NULL THEN 0 WHEN p3 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p3) AS DOUBLE)) AS INTEGER) END AS p3,
        CASE WHEN p4 IS NULL THEN 0 WHEN p4 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p4) AS DOUBLE)) AS INTEGER) END AS p4,
        CASE WHEN p5 IS NULL THEN 0 WHEN p5 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p5) AS DOUBLE)) AS INTEGER) END AS p5,
        CASE WHEN p6 IS NULL THEN 0 WHEN p6 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p6) AS DOUBLE)) AS INTEGER) END AS p6,
        CASE WHEN p7 IS NULL THEN 0 WHEN p7 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p7) AS DOUBLE)) AS INTEGER) END AS p7,
        CASE WHEN p8 IS NULL THEN 0 WHEN p8 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p8) AS DOUBLE)) AS INTEGER) END AS p8,
        CASE WHEN p9 IS NULL THEN 0 WHEN p9 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p9) AS DOUBLE)) AS INTEGER) END AS p9,
        CASE WHEN p10 IS NULL THEN 0 WHEN p10 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p10) AS DOUBLE)) AS INTEGER) END AS p10,
        CASE WHEN p11 IS NULL THEN 0 WHEN p11 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p11) AS DOUBLE)) AS INTEGER) END AS p11,
        CASE WHEN p12 IS NULL THEN 0 WHEN p12 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p12) AS DOUBLE)) AS INTEGER) END AS p12,
        CASE WHEN p13 IS NULL THEN 0 WHEN p13 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p13) AS DOUBLE)) AS INTEGER) END AS p13,
        CASE WHEN p14 IS NULL THEN 0 WHEN p14 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p14) AS DOUBLE)) AS INTEGER) END AS p14,
        CASE WHEN p15 IS NULL THEN 0 WHEN p15 = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(p15) AS DOUBLE)) AS INTEGER) END AS p15,
        CASE WHEN w IS NULL THEN 0 WHEN w = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(w) AS DOUBLE)) AS INTEGER) END AS w,
        CASE WHEN g IS NULL THEN 0 WHEN g = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(g) AS DOUBLE)) AS INTEGER) END AS g,
        CASE WHEN r IS NULL THEN 0 WHEN r = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(r) AS DOUBLE)) AS INTEGER) END AS r,
        CASE WHEN b IS NULL THEN 0 WHEN b = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(b) AS DOUBLE)) AS INTEGER) END AS b,
        CASE WHEN m IS NULL THEN 0 WHEN m = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(m) AS DOUBLE)) AS INTEGER) END AS m,
        CASE WHEN kuss IS NULL THEN 0 WHEN kuss = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(kuss) AS DOUBLE)) AS INTEGER) END AS kuss,
        CASE WHEN faces IS NULL THEN 0 WHEN faces = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(faces) AS DOUBLE)) AS INTEGER) END AS faces,
        CASE WHEN interv IS NULL THEN 0 WHEN interv = 'N' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(trim(interv) AS DOUBLE)) AS INTEGER) END AS interv
    FROM nonempty
),
reconciled AS (
    SELECT * REPLACE (greatest(kuss, w + g + r + b + m) AS kuss) FROM numbered
),
items_cleared AS (
    SELECT * REPLACE (CASE WHEN kuss IS NOT NULL THEN w END AS w, CASE WHEN kuss IS NOT NULL THEN g END AS g, CASE WHEN kuss IS NOT NULL THEN r END AS r, CASE WHEN kuss IS NOT NULL THEN b END AS b, CASE WHEN kuss IS NOT NULL THEN m END AS m) FROM reconciled
),
cells AS (
    SELECT DISTINCT 'p1' AS name, p1 AS value FROM items_cleared UNION SELECT DISTINCT 'p2' AS name, p2 AS value FROM items_cleared UNION SELECT DISTINCT 'p3' AS name, p3 AS value FROM items_cleared UNION SELECT DISTINCT 'p4' AS name, p4 AS value FROM items_cleared UNION SELECT DISTINCT 'p5' AS name, p5 AS value FROM items_cleared UNION SELECT DISTINCT 'p6' AS name, p6 AS value FROM items_cleared UNION SELECT DISTINCT 'p7' AS name, p7 AS value FROM items_cleared UNION SELECT DISTINCT 'p8' AS name, p8 AS value FROM items_cleared UNION SELECT DISTINCT 'p9' AS name, p9 AS value FROM items_cleared UNION SELECT DISTINCT 'p10' AS name, p10 AS value FROM items_cleared UNION SELECT DISTINCT 'p11' AS name, p11 AS value FROM items_cleared UNION SELECT DISTINCT 'p12' AS name, p12 AS value FROM items_cleared UNION SELECT DISTINCT 'p13' AS name, p13 AS value FROM items_cleared UNION SELECT DISTINCT 'p14' AS name, p14 AS value FROM items_cleared UNION SELECT DISTINCT 'p15' AS name, p15 AS value FROM items_cleared
)
SELECT value::INT AS value, count(*) AS n FROM cells GROUP BY value
