-- Per-slot scores filled within each child, with a 0/1 opioid flag.
WITH dose AS (
WITH ingest AS (
    SELECT pseudonym || '::' || strftime(datum, '%Y-%m-%d') AS ID, *
    FROM study_export
    QUALIFY row_number() OVER (PARTITION BY pseudonym, datum ORDER BY exported_at DESC, nr DESC) = 1
),
cells AS (
    SELECT ID, trunc(gewicht)::INT AS w, unnest([
        {'day': 0, 'time': 0, 'mg1': greatest(awr_dipi_mg_nach_score2, awr_dipi_mg_pflege), 'mg2': awr_dipi_15_mg, 'f1': awr_dipi_gabe, 'f2': awr_dipi_15_gabe},
        {'day': 0, 'time': 1, 'mg1': h4_dipi_mg, 'mg2': h4_dipi_15_mg, 'f1': h4_dipi_gabe, 'f2': h4_dipi_15_gabe},
        {'day': 0, 'time': 2, 'mg1': h8_dipi_mg, 'mg2': h8_dipi_15_mg, 'f1': h8_dipi_gabe, 'f2': h8_dipi_15_gabe},
        {'day': 1, 'time': 0, 'mg1': tag1_mo_dipi_mg, 'mg2': tag1_mo_dipi_15_mg, 'f1': tag1_mo_dipi_gabe, 'f2': tag1_mo_dipi_15_gabe},
        {'day': 1, 'time': 1, 'mg1': tag1_mi_dipi_mg, 'mg2': tag1_mi_dipi_15_mg, 'f1': tag1_mi_dipi_gabe, 'f2': tag1_mi_dipi_15_gabe},
        {'day': 1, 'time': 2, 'mg1': tag1_a_dipi_mg, 'mg2': tag1_a_dipi_15_mg, 'f1': tag1_a_dipi_gabe, 'f2': tag1_a_dipi_15_gabe},
        {'day': 2, 'time': 0, 'mg1': tag2_mo_dipi_mg, 'mg2': tag2_mo_dipi_15_mg, 'f1': tag2_mo_dipi_gabe, 'f2': tag2_mo_dipi_15_gabe},
        {'day': 2, 'time': 1, 'mg1': tag2_mi_dipi_mg, 'mg2': tag2_mi_dipi_15_mg, 'f1': tag2_mi_dipi_gabe, 'f2': tag2_mi_dipi_15_gabe},
        {'day': 2, 'time': 2, 'mg1': tag2_a_dipi_mg, 'mg2': tag2_a_dipi_15_mg, 'f1': tag2_a_dipi_gabe, 'f2': tag2_a_dipi_15_gabe},
        {'day': 3, 'time': 0, 'mg1': tag3_mo_dipi_mg, 'mg2': tag3_mo_dipi_15_mg, 'f1': tag3_mo_dipi_gabe, 'f2': tag3_mo_dipi_15_gabe},
        {'day': 3, 'time': 1, 'mg1': tag3_mi_dipi_mg, 'mg2': tag3_mi_dipi_15_mg, 'f1': tag3_mi_dipi_gabe, 'f2': tag3_mi_dipi_15_gabe},
        {'day': 3, 'time': 2, 'mg1': tag3_a_dipi_mg, 'mg2': tag3_a_dipi_15_mg, 'f1': tag3_a_dipi_gabe, 'f2': tag3_a_dipi_15_gabe}
    ], recursive := true)
    FROM ingest
),
units AS (
    SELECT ID, day, time,
        CASE WHEN w <> 0 THEN trunc(1000 * mg1 / w)::INT END AS u1,
        CASE WHEN w <> 0 THEN trunc(1000 * mg2 / w)::INT END AS u2,
        f1, f2
    FROM cells
),
given AS (
    SELECT ID, day, time, u1,
        CASE WHEN u1 > 0 THEN 1 WHEN u1 <= 0 THEN trunc(f1)::INT END AS g1,
        CASE WHEN u2 > 0 THEN 1 WHEN u2 <= 0 THEN trunc(f2)::INT END AS g2
    FROM units
)
SELECT ID, day::INT AS day, time::INT AS time, u1 AS Dipi,
    CASE WHEN g1 IS NULL AND g2 IS NULL THEN NULL
         WHEN coalesce(g1, 0) + coalesce(g2, 0) > 1 THEN 1 ELSE 0 END AS Dipi_repeat
FROM given
), scores AS (
WITH ingest AS (
    SELECT pseudonym || '::' || strftime(datum, '%Y-%m-%d') AS ID, *
    FROM study_export
    QUALIFY row_number() OVER (PARTITION BY pseudonym, datum ORDER BY exported_at DESC, nr DESC) = 1
),
scaled AS (
    SELECT *,
        CASE WHEN len(list_distinct([awr_kuss, awr_kuss_15, h4_kuss, h4_kuss_15, h8_kuss, h8_kuss_15, tag1_mo_kuss, tag1_mo_kuss_15, tag1_mi_kuss, tag1_mi_kuss_15, tag1_a_kuss, tag1_a_kuss_15, tag2_mo_kuss, tag2_mo_kuss_15, tag2_mi_kuss, tag2_mi_kuss_15, tag2_a_kuss, tag2_a_kuss_15, tag3_mo_kuss, tag3_mo_kuss_15, tag3_mi_kuss, tag3_mi_kuss_15, tag3_a_kuss, tag3_a_kuss_15])) + (CASE WHEN len(list_filter([awr_kuss, awr_kuss_15, h4_kuss, h4_kuss_15, h8_kuss, h8_kuss_15, tag1_mo_kuss, tag1_mo_kuss_15, tag1_mi_kuss, tag1_mi_kuss_15, tag1_a_kuss, tag1_a_kuss_15, tag2_mo_kuss, tag2_mo_kuss_15, tag2_mi_kuss, tag2_mi_kuss_15, tag2_a_kuss, tag2_a_kuss_15, tag3_mo_kuss, tag3_mo_kuss_15, tag3_mi_kuss, tag3_mi_kuss_15, tag3_a_kuss, tag3_a_kuss_15], lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END)
                > len(list_distinct([awr_faces, awr_faces_15, try_cast(trim(h4_faces) AS DOUBLE), h4_faces_15, h8_faces, h8_faces_15, tag1_mo_faces, tag1_mo_faces_15, tag1_mi_faces, tag1_mi_faces_15, tag1_a_faces, tag1_a_faces_15, tag2_mo_faces, tag2_mo_faces_15, tag2_mi_faces, tag2_mi_faces_15, tag2_a_faces, tag2_a_faces_15, tag3_mo_faces, tag3_mo_faces_15, tag3_mi_faces, tag3_mi_faces_15, tag3_a_faces, tag3_a_faces_15])) + (CASE WHEN len(list_filter([awr_faces, awr_faces_15, try_cast(trim(h4_faces) AS DOUBLE), h4_faces_15, h8_faces, h8_faces_15, tag1_mo_faces, tag1_mo_faces_15, tag1_mi_faces, tag1_mi_faces_15, tag1_a_faces, tag1_a_faces_15, tag2_mo_faces, tag2_mo_faces_15, tag2_mi_faces, tag2_mi_faces_15, tag2_a_faces, tag2_a_faces_15, tag3_mo_faces, tag3_mo_faces_15, tag3_mi_faces, tag3_mi_faces_15, tag3_a_faces, tag3_a_faces_15], lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END)
             THEN 'KUSS' ELSE 'FACES' END AS scale
    FROM ingest
),
cells AS (
    SELECT ID, scale, unnest([
        {'day': 0, 'time': 0, 'kuss': awr_kuss, 'kuss15': awr_kuss_15, 'faces': awr_faces, 'faces15': awr_faces_15, 'ppmd': awr_ppmd},
        {'day': 0, 'time': 1, 'kuss': h4_kuss, 'kuss15': h4_kuss_15, 'faces': try_cast(trim(h4_faces) AS DOUBLE), 'faces15': h4_faces_15, 'ppmd': h4_ppmd},
        {'day': 0, 'time': 2, 'kuss': h8_kuss, 'kuss15': h8_kuss_15, 'faces': h8_faces, 'faces15': h8_faces_15, 'ppmd': h8_ppmd},
        {'day': 1, 'time': 0, 'kuss': tag1_mo_kuss, 'kuss15': tag1_mo_kuss_15, 'faces': tag1_mo_faces, 'faces15': tag1_mo_faces_15, 'ppmd': tag1_mo_ppmd},
        {'day': 1, 'time': 1, 'kuss': tag1_mi_kuss, 'kuss15': tag1_mi_kuss_15, 'faces': tag1_mi_faces, 'faces15': tag1_mi_faces_15, 'ppmd': tag1_mi_ppmd},
        {'day': 1, 'time': 2, 'kuss': tag1_a_kuss, 'kuss15': tag1_a_kuss_15, 'faces': tag1_a_faces, 'faces15': tag1_a_faces_15, 'ppmd': tag1_a_ppmd},
        {'day': 2, 'time': 0, 'kuss': tag2_mo_kuss, 'kuss15': tag2_mo_kuss_15, 'faces': tag2_mo_faces, 'faces15': tag2_mo_faces_15, 'ppmd': tag2_mo_ppmd},
        {'day': 2, 'time': 1, 'kuss': tag2_mi_kuss, 'kuss15': tag2_mi_kuss_15, 'faces': tag2_mi_faces, 'faces15': tag2_mi_faces_15, 'ppmd': tag2_mi_ppmd},
        {'day': 2, 'time': 2, 'kuss': tag2_a_kuss, 'kuss15': tag2_a_kuss_15, 'faces': tag2_a_faces, 'faces15': tag2_a_faces_15, 'ppmd': tag2_a_ppmd},
        {'day': 3, 'time': 0, 'kuss': tag3_mo_kuss, 'kuss15': tag3_mo_kuss_15, 'faces': tag3_mo_faces, 'faces15': tag3_mo_faces_15, 'ppmd': tag3_mo_ppmd},
        {'day': 3, 'time': 1, 'kuss': tag3_mi_kuss, 'kuss15': tag3_mi_kuss_15, 'faces': tag3_mi_faces, 'faces15': tag3_mi_faces_15, 'ppmd': tag3_mi_ppmd},
        {'day': 3, 'time': 2, 'kuss': tag3_a_kuss, 'kuss15': tag3_a_kuss_15, 'faces': tag3_a_faces, 'faces15': tag3_a_faces_15, 'ppmd': tag3_a_ppmd}
    ], recursive := true)
    FROM scaled
)
SELECT ID, day::INT AS day, time::INT AS time, scale,
    kuss::DOUBLE AS kuss, (kuss15 - kuss)::DOUBLE AS kuss_repeat,
    faces::DOUBLE AS faces, (faces15 - faces)::DOUBLE AS faces_repeat, ppmd::DOUBLE AS ppmd
FROM cells
)
SELECT s.ID, s.day, s.time, s.scale, coalesce(last_value(s.ppmd IGNORE NULLS) OVER (PARTITION BY ID ORDER BY day, time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(s.ppmd IGNORE NULLS) OVER (PARTITION BY ID ORDER BY day, time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ppmd, coalesce(last_value(s.kuss IGNORE NULLS) OVER (PARTITION BY ID ORDER BY day, time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(s.kuss IGNORE NULLS) OVER (PARTITION BY ID ORDER BY day, time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS kuss, coalesce(last_value(s.faces IGNORE NULLS) OVER (PARTITION BY ID ORDER BY day, time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(s.faces IGNORE NULLS) OVER (PARTITION BY ID ORDER BY day, time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS faces,
    coalesce(CASE WHEN d.Dipi > 0 THEN 1 ELSE d.Dipi END, 0)::INT AS Dipi
FROM scores s LEFT JOIN dose d USING (ID, day, time)
