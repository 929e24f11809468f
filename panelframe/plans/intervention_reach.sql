-- Children ever treated with rescue opioid, and all children.
WITH ordered AS (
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
capped AS (
    SELECT * REPLACE (CASE WHEN p1 > 1 THEN 1 ELSE p1 END AS p1, CASE WHEN p2 > 1 THEN 1 ELSE p2 END AS p2, CASE WHEN p3 > 1 THEN 1 ELSE p3 END AS p3, CASE WHEN p4 > 1 THEN 1 ELSE p4 END AS p4, CASE WHEN p5 > 1 THEN 1 ELSE p5 END AS p5, CASE WHEN p6 > 1 THEN 1 ELSE p6 END AS p6, CASE WHEN p7 > 1 THEN 1 ELSE p7 END AS p7, CASE WHEN p8 > 1 THEN 1 ELSE p8 END AS p8, CASE WHEN p9 > 1 THEN 1 ELSE p9 END AS p9, CASE WHEN p10 > 1 THEN 1 ELSE p10 END AS p10, CASE WHEN p11 > 1 THEN 1 ELSE p11 END AS p11, CASE WHEN p12 > 1 THEN 1 ELSE p12 END AS p12, CASE WHEN p13 > 1 THEN 1 ELSE p13 END AS p13, CASE WHEN p14 > 1 THEN 1 ELSE p14 END AS p14, CASE WHEN p15 > 1 THEN 1 ELSE p15 END AS p15) FROM items_cleared
),
counted AS (
    SELECT *, (p1 IS NULL)::INT + (p2 IS NULL)::INT + (p3 IS NULL)::INT + (p4 IS NULL)::INT + (p5 IS NULL)::INT + (p6 IS NULL)::INT + (p7 IS NULL)::INT + (p8 IS NULL)::INT + (p9 IS NULL)::INT + (p10 IS NULL)::INT + (p11 IS NULL)::INT + (p12 IS NULL)::INT + (p13 IS NULL)::INT + (p14 IS NULL)::INT + (p15 IS NULL)::INT AS nr_na FROM capped
),
filled AS (
    SELECT * EXCLUDE (nr_na) REPLACE (CASE WHEN nr_na BETWEEN 1 AND 14 AND p1 IS NULL THEN 0 ELSE p1 END AS p1, CASE WHEN nr_na BETWEEN 1 AND 14 AND p2 IS NULL THEN 0 ELSE p2 END AS p2, CASE WHEN nr_na BETWEEN 1 AND 14 AND p3 IS NULL THEN 0 ELSE p3 END AS p3, CASE WHEN nr_na BETWEEN 1 AND 14 AND p4 IS NULL THEN 0 ELSE p4 END AS p4, CASE WHEN nr_na BETWEEN 1 AND 14 AND p5 IS NULL THEN 0 ELSE p5 END AS p5, CASE WHEN nr_na BETWEEN 1 AND 14 AND p6 IS NULL THEN 0 ELSE p6 END AS p6, CASE WHEN nr_na BETWEEN 1 AND 14 AND p7 IS NULL THEN 0 ELSE p7 END AS p7, CASE WHEN nr_na BETWEEN 1 AND 14 AND p8 IS NULL THEN 0 ELSE p8 END AS p8, CASE WHEN nr_na BETWEEN 1 AND 14 AND p9 IS NULL THEN 0 ELSE p9 END AS p9, CASE WHEN nr_na BETWEEN 1 AND 14 AND p10 IS NULL THEN 0 ELSE p10 END AS p10, CASE WHEN nr_na BETWEEN 1 AND 14 AND p11 IS NULL THEN 0 ELSE p11 END AS p11, CASE WHEN nr_na BETWEEN 1 AND 14 AND p12 IS NULL THEN 0 ELSE p12 END AS p12, CASE WHEN nr_na BETWEEN 1 AND 14 AND p13 IS NULL THEN 0 ELSE p13 END AS p13, CASE WHEN nr_na BETWEEN 1 AND 14 AND p14 IS NULL THEN 0 ELSE p14 END AS p14, CASE WHEN nr_na BETWEEN 1 AND 14 AND p15 IS NULL THEN 0 ELSE p15 END AS p15) FROM counted
),
masked AS (
    SELECT * REPLACE (CASE WHEN time = 1 THEN NULL ELSE p1 END AS p1, CASE WHEN time = 1 THEN NULL ELSE p2 END AS p2, CASE WHEN time = 1 THEN NULL ELSE p3 END AS p3, CASE WHEN time = 1 THEN NULL ELSE p4 END AS p4, CASE WHEN time = 1 THEN NULL ELSE p5 END AS p5, CASE WHEN time = 1 THEN NULL ELSE p6 END AS p6, CASE WHEN time = 1 THEN NULL ELSE p7 END AS p7, CASE WHEN time = 1 THEN NULL ELSE p8 END AS p8, CASE WHEN time = 1 THEN NULL ELSE p9 END AS p9, CASE WHEN time = 1 THEN NULL ELSE p10 END AS p10, CASE WHEN time = 1 THEN NULL ELSE p11 END AS p11, CASE WHEN time = 1 THEN NULL ELSE p12 END AS p12, CASE WHEN time = 1 THEN NULL ELSE p13 END AS p13, CASE WHEN time = 1 THEN NULL ELSE p14 END AS p14, CASE WHEN time = 1 THEN NULL ELSE p15 END AS p15) FROM filled
)
SELECT pseudo_id, real_id, time::INT AS time, p1::INT AS p1, p2::INT AS p2, p3::INT AS p3, p4::INT AS p4, p5::INT AS p5, p6::INT AS p6, p7::INT AS p7, p8::INT AS p8, p9::INT AS p9, p10::INT AS p10, p11::INT AS p11, p12::INT AS p12, p13::INT AS p13, p14::INT AS p14, p15::INT AS p15, w::INT AS w, g::INT AS g, r::INT AS r, b::INT AS b, m::INT AS m, kuss::INT AS kuss, faces::INT AS faces, interv::INT AS interv, (p1 + p2 + p3 + p4 + p5 + p6 + p7 + p8 + p9 + p10 + p11 + p12 + p13 + p14 + p15)::INT AS ppmd
FROM masked
)
SELECT count(DISTINCT CASE WHEN interv = 1 THEN pseudo_id END) AS children_with_interv, count(DISTINCT pseudo_id) AS children_total FROM ordered
