-- Profile of every numeric column of the observation table: missing rate, mean, sd, 8-bin histogram.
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
SELECT 'time' AS variable, 100.0 * count(*) FILTER (WHERE time IS NULL) / count(*) AS missing_rate,
    avg(time) AS mean, stddev_samp(time) AS sd,
    CASE WHEN count(time) > 0 THEN [count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE time IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((time - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(time)::DOUBLE AS mn, max(time)::DOUBLE AS mx FROM ordered) AS ext_time
GROUP BY mn, mx
UNION ALL
SELECT 'p1' AS variable, 100.0 * count(*) FILTER (WHERE p1 IS NULL) / count(*) AS missing_rate,
    avg(p1) AS mean, stddev_samp(p1) AS sd,
    CASE WHEN count(p1) > 0 THEN [count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p1 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p1 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p1)::DOUBLE AS mn, max(p1)::DOUBLE AS mx FROM ordered) AS ext_p1
GROUP BY mn, mx
UNION ALL
SELECT 'p2' AS variable, 100.0 * count(*) FILTER (WHERE p2 IS NULL) / count(*) AS missing_rate,
    avg(p2) AS mean, stddev_samp(p2) AS sd,
    CASE WHEN count(p2) > 0 THEN [count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p2 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p2 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p2)::DOUBLE AS mn, max(p2)::DOUBLE AS mx FROM ordered) AS ext_p2
GROUP BY mn, mx
UNION ALL
SELECT 'p3' AS variable, 100.0 * count(*) FILTER (WHERE p3 IS NULL) / count(*) AS missing_rate,
    avg(p3) AS mean, stddev_samp(p3) AS sd,
    CASE WHEN count(p3) > 0 THEN [count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p3 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p3 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p3)::DOUBLE AS mn, max(p3)::DOUBLE AS mx FROM ordered) AS ext_p3
GROUP BY mn, mx
UNION ALL
SELECT 'p4' AS variable, 100.0 * count(*) FILTER (WHERE p4 IS NULL) / count(*) AS missing_rate,
    avg(p4) AS mean, stddev_samp(p4) AS sd,
    CASE WHEN count(p4) > 0 THEN [count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p4 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p4 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p4)::DOUBLE AS mn, max(p4)::DOUBLE AS mx FROM ordered) AS ext_p4
GROUP BY mn, mx
UNION ALL
SELECT 'p5' AS variable, 100.0 * count(*) FILTER (WHERE p5 IS NULL) / count(*) AS missing_rate,
    avg(p5) AS mean, stddev_samp(p5) AS sd,
    CASE WHEN count(p5) > 0 THEN [count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p5 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p5 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p5)::DOUBLE AS mn, max(p5)::DOUBLE AS mx FROM ordered) AS ext_p5
GROUP BY mn, mx
UNION ALL
SELECT 'p6' AS variable, 100.0 * count(*) FILTER (WHERE p6 IS NULL) / count(*) AS missing_rate,
    avg(p6) AS mean, stddev_samp(p6) AS sd,
    CASE WHEN count(p6) > 0 THEN [count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p6 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p6 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p6)::DOUBLE AS mn, max(p6)::DOUBLE AS mx FROM ordered) AS ext_p6
GROUP BY mn, mx
UNION ALL
SELECT 'p7' AS variable, 100.0 * count(*) FILTER (WHERE p7 IS NULL) / count(*) AS missing_rate,
    avg(p7) AS mean, stddev_samp(p7) AS sd,
    CASE WHEN count(p7) > 0 THEN [count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p7 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p7 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p7)::DOUBLE AS mn, max(p7)::DOUBLE AS mx FROM ordered) AS ext_p7
GROUP BY mn, mx
UNION ALL
SELECT 'p8' AS variable, 100.0 * count(*) FILTER (WHERE p8 IS NULL) / count(*) AS missing_rate,
    avg(p8) AS mean, stddev_samp(p8) AS sd,
    CASE WHEN count(p8) > 0 THEN [count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p8 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p8 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p8)::DOUBLE AS mn, max(p8)::DOUBLE AS mx FROM ordered) AS ext_p8
GROUP BY mn, mx
UNION ALL
SELECT 'p9' AS variable, 100.0 * count(*) FILTER (WHERE p9 IS NULL) / count(*) AS missing_rate,
    avg(p9) AS mean, stddev_samp(p9) AS sd,
    CASE WHEN count(p9) > 0 THEN [count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p9 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p9 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p9)::DOUBLE AS mn, max(p9)::DOUBLE AS mx FROM ordered) AS ext_p9
GROUP BY mn, mx
UNION ALL
SELECT 'p10' AS variable, 100.0 * count(*) FILTER (WHERE p10 IS NULL) / count(*) AS missing_rate,
    avg(p10) AS mean, stddev_samp(p10) AS sd,
    CASE WHEN count(p10) > 0 THEN [count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p10 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p10 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p10)::DOUBLE AS mn, max(p10)::DOUBLE AS mx FROM ordered) AS ext_p10
GROUP BY mn, mx
UNION ALL
SELECT 'p11' AS variable, 100.0 * count(*) FILTER (WHERE p11 IS NULL) / count(*) AS missing_rate,
    avg(p11) AS mean, stddev_samp(p11) AS sd,
    CASE WHEN count(p11) > 0 THEN [count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p11 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p11 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p11)::DOUBLE AS mn, max(p11)::DOUBLE AS mx FROM ordered) AS ext_p11
GROUP BY mn, mx
UNION ALL
SELECT 'p12' AS variable, 100.0 * count(*) FILTER (WHERE p12 IS NULL) / count(*) AS missing_rate,
    avg(p12) AS mean, stddev_samp(p12) AS sd,
    CASE WHEN count(p12) > 0 THEN [count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p12 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p12 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p12)::DOUBLE AS mn, max(p12)::DOUBLE AS mx FROM ordered) AS ext_p12
GROUP BY mn, mx
UNION ALL
SELECT 'p13' AS variable, 100.0 * count(*) FILTER (WHERE p13 IS NULL) / count(*) AS missing_rate,
    avg(p13) AS mean, stddev_samp(p13) AS sd,
    CASE WHEN count(p13) > 0 THEN [count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p13 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p13 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p13)::DOUBLE AS mn, max(p13)::DOUBLE AS mx FROM ordered) AS ext_p13
GROUP BY mn, mx
UNION ALL
SELECT 'p14' AS variable, 100.0 * count(*) FILTER (WHERE p14 IS NULL) / count(*) AS missing_rate,
    avg(p14) AS mean, stddev_samp(p14) AS sd,
    CASE WHEN count(p14) > 0 THEN [count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p14 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p14 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p14)::DOUBLE AS mn, max(p14)::DOUBLE AS mx FROM ordered) AS ext_p14
GROUP BY mn, mx
UNION ALL
SELECT 'p15' AS variable, 100.0 * count(*) FILTER (WHERE p15 IS NULL) / count(*) AS missing_rate,
    avg(p15) AS mean, stddev_samp(p15) AS sd,
    CASE WHEN count(p15) > 0 THEN [count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE p15 IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((p15 - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(p15)::DOUBLE AS mn, max(p15)::DOUBLE AS mx FROM ordered) AS ext_p15
GROUP BY mn, mx
UNION ALL
SELECT 'w' AS variable, 100.0 * count(*) FILTER (WHERE w IS NULL) / count(*) AS missing_rate,
    avg(w) AS mean, stddev_samp(w) AS sd,
    CASE WHEN count(w) > 0 THEN [count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE w IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((w - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(w)::DOUBLE AS mn, max(w)::DOUBLE AS mx FROM ordered) AS ext_w
GROUP BY mn, mx
UNION ALL
SELECT 'g' AS variable, 100.0 * count(*) FILTER (WHERE g IS NULL) / count(*) AS missing_rate,
    avg(g) AS mean, stddev_samp(g) AS sd,
    CASE WHEN count(g) > 0 THEN [count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE g IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((g - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(g)::DOUBLE AS mn, max(g)::DOUBLE AS mx FROM ordered) AS ext_g
GROUP BY mn, mx
UNION ALL
SELECT 'r' AS variable, 100.0 * count(*) FILTER (WHERE r IS NULL) / count(*) AS missing_rate,
    avg(r) AS mean, stddev_samp(r) AS sd,
    CASE WHEN count(r) > 0 THEN [count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE r IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((r - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(r)::DOUBLE AS mn, max(r)::DOUBLE AS mx FROM ordered) AS ext_r
GROUP BY mn, mx
UNION ALL
SELECT 'b' AS variable, 100.0 * count(*) FILTER (WHERE b IS NULL) / count(*) AS missing_rate,
    avg(b) AS mean, stddev_samp(b) AS sd,
    CASE WHEN count(b) > 0 THEN [count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE b IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((b - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(b)::DOUBLE AS mn, max(b)::DOUBLE AS mx FROM ordered) AS ext_b
GROUP BY mn, mx
UNION ALL
SELECT 'm' AS variable, 100.0 * count(*) FILTER (WHERE m IS NULL) / count(*) AS missing_rate,
    avg(m) AS mean, stddev_samp(m) AS sd,
    CASE WHEN count(m) > 0 THEN [count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE m IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((m - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(m)::DOUBLE AS mn, max(m)::DOUBLE AS mx FROM ordered) AS ext_m
GROUP BY mn, mx
UNION ALL
SELECT 'kuss' AS variable, 100.0 * count(*) FILTER (WHERE kuss IS NULL) / count(*) AS missing_rate,
    avg(kuss) AS mean, stddev_samp(kuss) AS sd,
    CASE WHEN count(kuss) > 0 THEN [count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE kuss IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((kuss - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(kuss)::DOUBLE AS mn, max(kuss)::DOUBLE AS mx FROM ordered) AS ext_kuss
GROUP BY mn, mx
UNION ALL
SELECT 'faces' AS variable, 100.0 * count(*) FILTER (WHERE faces IS NULL) / count(*) AS missing_rate,
    avg(faces) AS mean, stddev_samp(faces) AS sd,
    CASE WHEN count(faces) > 0 THEN [count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE faces IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((faces - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(faces)::DOUBLE AS mn, max(faces)::DOUBLE AS mx FROM ordered) AS ext_faces
GROUP BY mn, mx
UNION ALL
SELECT 'interv' AS variable, 100.0 * count(*) FILTER (WHERE interv IS NULL) / count(*) AS missing_rate,
    avg(interv) AS mean, stddev_samp(interv) AS sd,
    CASE WHEN count(interv) > 0 THEN [count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE interv IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((interv - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(interv)::DOUBLE AS mn, max(interv)::DOUBLE AS mx FROM ordered) AS ext_interv
GROUP BY mn, mx
UNION ALL
SELECT 'ppmd' AS variable, 100.0 * count(*) FILTER (WHERE ppmd IS NULL) / count(*) AS missing_rate,
    avg(ppmd) AS mean, stddev_samp(ppmd) AS sd,
    CASE WHEN count(ppmd) > 0 THEN [count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 0), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 1), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 2), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 3), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 4), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 5), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 6), count(*) FILTER (WHERE ppmd IS NOT NULL AND CASE WHEN mx = mn THEN 0 ELSE least(floor((ppmd - mn) * 8.0 / (mx - mn)), 7) END = 7)] END AS hist
FROM ordered, (SELECT min(ppmd)::DOUBLE AS mn, max(ppmd)::DOUBLE AS mx FROM ordered) AS ext_ppmd
GROUP BY mn, mx
