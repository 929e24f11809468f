-- Quartiles over children of the treated-minus-untreated change.
WITH coded AS (
WITH workbook AS (
    SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(file_modified) OVER (PARTITION BY source_file) AS newest FROM sheet_rows
    ) WHERE file_modified = newest
    QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY file_modified) = 1
),
decoded AS (
    SELECT source_file, row_no, Pseudo AS pseudo_id, reaI_ID AS real_id, Time AS time_code,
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
    FROM workbook
),
signal AS (SELECT * FROM decoded WHERE coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0) + coalesce(p5, 0) + coalesce(p6, 0) + coalesce(p7, 0) + coalesce(p8, 0) + coalesce(p9, 0) + coalesce(p10, 0) + coalesce(p11, 0) + coalesce(p12, 0) + coalesce(p13, 0) + coalesce(p14, 0) + coalesce(p15, 0) + coalesce(w, 0) + coalesce(g, 0) + coalesce(r, 0) + coalesce(b, 0) + coalesce(m, 0) + coalesce(kuss, 0) + coalesce(faces, 0) + coalesce(interv, 0) > 0),
filled AS (
    SELECT * REPLACE (coalesce(last_value(pseudo_id IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(pseudo_id IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS pseudo_id, coalesce(last_value(real_id IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(real_id IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS real_id) FROM signal
),
coded_time AS (
    SELECT *, regexp_replace(regexp_replace(time_code, 'D', ''), 'postOP', '01') AS t FROM filled
),
timed AS (
    SELECT * EXCLUDE (t),
        CASE WHEN regexp_matches(substr(t, 1, 1), '^[0-9]$') THEN substr(t, 1, 1)::INT END AS day,
        CASE WHEN regexp_matches(substr(t, 2, 1), '^[0-9]$') THEN substr(t, 2, 1)::INT END AS time
    FROM coded_time
),
horizon AS (
    SELECT *, day * 3 + time AS time_axis FROM timed WHERE day * 3 + time <= 14
),
capped AS (
    SELECT * REPLACE (CASE WHEN p1 > 0 THEN 1 ELSE p1 END AS p1, CASE WHEN p2 > 0 THEN 1 ELSE p2 END AS p2, CASE WHEN p3 > 0 THEN 1 ELSE p3 END AS p3, CASE WHEN p4 > 0 THEN 1 ELSE p4 END AS p4, CASE WHEN p5 > 0 THEN 1 ELSE p5 END AS p5, CASE WHEN p6 > 0 THEN 1 ELSE p6 END AS p6, CASE WHEN p7 > 0 THEN 1 ELSE p7 END AS p7, CASE WHEN p8 > 0 THEN 1 ELSE p8 END AS p8, CASE WHEN p9 > 0 THEN 1 ELSE p9 END AS p9, CASE WHEN p10 > 0 THEN 1 ELSE p10 END AS p10, CASE WHEN p11 > 0 THEN 1 ELSE p11 END AS p11, CASE WHEN p12 > 0 THEN 1 ELSE p12 END AS p12, CASE WHEN p13 > 0 THEN 1 ELSE p13 END AS p13, CASE WHEN p14 > 0 THEN 1 ELSE p14 END AS p14, CASE WHEN p15 > 0 THEN 1 ELSE p15 END AS p15) FROM horizon
),
dist AS (
    SELECT DISTINCT pseudo_id, real_id, day, time, time_axis, p1, p2, p3, p4, p5, p6, p7, p8, p9, p10, p11, p12, p13, p14, p15, w, g, r, b, m, kuss, faces, interv
    FROM capped WHERE coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0) + coalesce(p5, 0) + coalesce(p6, 0) + coalesce(p7, 0) + coalesce(p8, 0) + coalesce(p9, 0) + coalesce(p10, 0) + coalesce(p11, 0) + coalesce(p12, 0) + coalesce(p13, 0) + coalesce(p14, 0) + coalesce(p15, 0) + coalesce(w, 0) + coalesce(g, 0) + coalesce(r, 0) + coalesce(b, 0) + coalesce(m, 0) + coalesce(kuss, 0) + coalesce(faces, 0) + coalesce(interv, 0) > 0
),
scored AS (
    SELECT *, CASE WHEN p1 IS NOT NULL OR p2 IS NOT NULL OR p3 IS NOT NULL OR p4 IS NOT NULL OR p5 IS NOT NULL OR p6 IS NOT NULL OR p7 IS NOT NULL OR p8 IS NOT NULL OR p9 IS NOT NULL OR p10 IS NOT NULL OR p11 IS NOT NULL OR p12 IS NOT NULL OR p13 IS NOT NULL OR p14 IS NOT NULL OR p15 IS NOT NULL THEN coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0) + coalesce(p5, 0) + coalesce(p6, 0) + coalesce(p7, 0) + coalesce(p8, 0) + coalesce(p9, 0) + coalesce(p10, 0) + coalesce(p11, 0) + coalesce(p12, 0) + coalesce(p13, 0) + coalesce(p14, 0) + coalesce(p15, 0) END AS ppmd, CASE WHEN w IS NOT NULL OR g IS NOT NULL OR r IS NOT NULL OR b IS NOT NULL OR m IS NOT NULL THEN coalesce(w, 0) + coalesce(g, 0) + coalesce(r, 0) + coalesce(b, 0) + coalesce(m, 0) END AS kuss_sum FROM dist
),
weighted AS (
    SELECT *, CASE WHEN kuss IS NOT NULL OR faces IS NOT NULL OR trunc(ppmd * 2 / 3)::INT IS NOT NULL THEN coalesce(kuss, 0) + coalesce(faces, 0) + coalesce(trunc(ppmd * 2 / 3)::INT, 0) END AS weighted_score FROM scored
),
masked AS (
    SELECT * REPLACE (CASE WHEN time_axis = 1 THEN NULL ELSE ppmd END AS ppmd) FROM weighted
)
SELECT pseudo_id, real_id, day::INT AS day, time::INT AS time, time_axis::INT AS time_axis,
    p1::INT AS p1, p2::INT AS p2, p3::INT AS p3, p4::INT AS p4, p5::INT AS p5, p6::INT AS p6, p7::INT AS p7, p8::INT AS p8, p9::INT AS p9, p10::INT AS p10, p11::INT AS p11, p12::INT AS p12, p13::INT AS p13, p14::INT AS p14, p15::INT AS p15, w::INT AS w, g::INT AS g, r::INT AS r, b::INT AS b, m::INT AS m, kuss::INT AS kuss, faces::INT AS faces, interv::INT AS interv, ppmd::INT AS ppmd, kuss_sum::INT AS kuss_sum, weighted_score::INT AS weighted_score
FROM masked
WHERE NOT coalesce(weighted_score = 0 AND interv = 1, false)
  AND NOT (kuss IS NULL AND faces IS NULL AND ppmd IS NULL)
),
long AS (SELECT 'faces' AS scale, pseudo_id, interv, faces AS v FROM coded WHERE pseudo_id IS NOT NULL AND interv IN (0, 1) AND faces IS NOT NULL UNION ALL SELECT 'kuss' AS scale, pseudo_id, interv, kuss AS v FROM coded WHERE pseudo_id IS NOT NULL AND interv IN (0, 1) AND kuss IS NOT NULL UNION ALL SELECT 'ppmd' AS scale, pseudo_id, interv, ppmd AS v FROM coded WHERE pseudo_id IS NOT NULL AND interv IN (0, 1) AND ppmd IS NOT NULL),
both_groups AS (SELECT scale, pseudo_id FROM long GROUP BY scale, pseudo_id HAVING count(DISTINCT interv) = 2),
contrast AS (
    SELECT scale, pseudo_id, interv::INT AS interv, min(v)::INT AS min, trunc(median(v))::INT AS med, max(v)::INT AS max
    FROM long SEMI JOIN both_groups USING (scale, pseudo_id)
    GROUP BY scale, pseudo_id, interv
),
diffs AS (
    SELECT a.scale, a.pseudo_id, b.min - a.min AS min_diff, b.med - a.med AS med_diff, b.max - a.max AS max_diff
    FROM contrast a JOIN contrast b ON a.scale = b.scale AND a.pseudo_id = b.pseudo_id AND a.interv = 0 AND b.interv = 1
),
longd AS (UNPIVOT diffs ON min_diff, med_diff, max_diff INTO NAME variable VALUE d)
SELECT scale, variable, quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.75) AS p75
FROM longd GROUP BY scale, variable
