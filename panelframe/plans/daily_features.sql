-- One feature row per surgery and day.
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
), slots AS (
    SELECT s.*, d.Dipi, d.Dipi_repeat,
        (CASE WHEN d.Dipi > 1 THEN 1 ELSE d.Dipi END) + d.Dipi_repeat AS Dipi_boli
    FROM scores s LEFT JOIN dose d USING (ID, day, time)
), med AS (
WITH ingest AS (
    SELECT pseudonym || '::' || strftime(datum, '%Y-%m-%d') AS ID, *
    FROM study_export
    QUALIFY row_number() OVER (PARTITION BY pseudonym, datum ORDER BY exported_at DESC, nr DESC) = 1
),
cells AS (
    SELECT ID, trunc(gewicht)::INT AS w, unnest([
        {'day': 0, 'm1': op_tag_metamizol_mg, 'm2': greatest(awr_metamizol_mg, try_cast(trim(awr_novalgin_mg) AS DOUBLE)), 'ibu': op_tag_ibu_mg, 'par': op_tag_paracetamol_mg},
        {'day': 1, 'm1': greatest(tag1_metamizol_mg, novalgin_tag_1_mg), 'm2': NULL::DOUBLE, 'ibu': tag1_ibu_mg, 'par': tag1_paracetamol_mg},
        {'day': 2, 'm1': tag2_metamizol_mg, 'm2': NULL::DOUBLE, 'ibu': tag2_ibu_mg, 'par': tag2_paractamol_mg},
        {'day': 3, 'm1': tag3_metamizol_mg, 'm2': NULL::DOUBLE, 'ibu': tag3_ibu_mg, 'par': tag3_paracetamol_mg}
    ], recursive := true)
    FROM ingest
)
SELECT ID, day::INT AS day,
    (coalesce(CASE WHEN w <> 0 THEN trunc((m1) / w)::INT END, 0) + coalesce(CASE WHEN w <> 0 THEN trunc((m2) / w)::INT END, 0))::INT AS Metamizol,
    coalesce(CASE WHEN w <> 0 THEN trunc((ibu) / w)::INT END, 0)::INT AS Ibuprofen,
    coalesce(CASE WHEN w <> 0 THEN trunc((par) / w)::INT END, 0)::INT AS Paracetamol
FROM cells
), fl AS (
WITH ingest AS (
    SELECT pseudonym || '::' || strftime(datum, '%Y-%m-%d') AS ID, *
    FROM study_export
    QUALIFY row_number() OVER (PARTITION BY pseudonym, datum ORDER BY exported_at DESC, nr DESC) = 1
),
cells AS (
    SELECT ID, trunc(gewicht)::INT AS w, unnest([
        {'day': 0, 'drink': op_tag_trinkmenge_ml, 'inf': op_tag_infusion_ml, 'erb': op_tag_erbrechen, 'vom': op_tag_vomex},
        {'day': 1, 'drink': tag1_trinkmenge_ml, 'inf': tag1_infusion_ml, 'erb': tag1_erbrechen, 'vom': tag1_vomex},
        {'day': 2, 'drink': tag2_trinkmenge_ml, 'inf': tag2_infusion_ml, 'erb': tag2_erbrechen, 'vom': tag2_vomex},
        {'day': 3, 'drink': tag3_trinkmenge_ml, 'inf': tag3_infusion_ml, 'erb': tag3_erbrechen, 'vom': tag3_vomex}
    ], recursive := true)
    FROM ingest
),
per_kg AS (
    SELECT ID, day,
        CASE WHEN w <> 0 THEN trunc(drink)::INT / w END AS Trinkmenge,
        CASE WHEN w <> 0 THEN trunc(inf)::INT / w END AS Infusion,
        coalesce(trunc(erb)::INT, 0) AS Erbrechen,
        coalesce(trunc(vom)::INT, 0) AS Vomex
    FROM cells
)
SELECT ID, day::INT AS day, Trinkmenge::DOUBLE AS Trinkmenge, Infusion::DOUBLE AS Infusion,
    (Trinkmenge + Infusion)::DOUBLE AS TotalFluids, Erbrechen::INT AS Erbrechen, Vomex::INT AS Vomex
FROM per_kg
), daily AS (
    SELECT ID, day, first(scale) AS scale,
        trunc(CASE WHEN count(kuss) = count(*) THEN min(kuss) END)::INT AS kuss_min,
        trunc(median(kuss))::INT AS kuss_median,
        trunc(CASE WHEN count(kuss) = count(*) THEN max(kuss) END)::INT AS kuss_max,
        trunc(coalesce(sum(kuss), 0))::INT AS kuss_sum,
        trunc(CASE WHEN count(kuss) = count(*) THEN max(kuss) - min(kuss) END)::INT AS kuss_range,
        trunc(CASE WHEN count(faces) = count(*) THEN min(faces) END)::INT AS faces_min,
        trunc(median(faces))::INT AS faces_median,
        trunc(CASE WHEN count(faces) = count(*) THEN max(faces) END)::INT AS faces_max,
        trunc(coalesce(sum(faces), 0))::INT AS faces_sum,
        trunc(CASE WHEN count(faces) = count(*) THEN max(faces) - min(faces) END)::INT AS faces_range,
        trunc(CASE WHEN count(ppmd) = count(*) THEN min(ppmd) END)::INT AS ppmd_min,
        trunc(median(ppmd))::INT AS ppmd_median,
        trunc(CASE WHEN count(ppmd) = count(*) THEN max(ppmd) END)::INT AS ppmd_max,
        trunc(coalesce(sum(ppmd), 0))::INT AS ppmd_sum,
        trunc(CASE WHEN count(ppmd) = count(*) THEN max(ppmd) - min(ppmd) END)::INT AS ppmd_range,
        trunc(CASE WHEN count(Dipi_boli) = count(*) THEN min(Dipi_boli) END)::INT AS Dipi_min,
        trunc(median(Dipi_boli))::INT AS Dipi_median,
        trunc(CASE WHEN count(Dipi_boli) = count(*) THEN max(Dipi_boli) END)::INT AS Dipi_max,
        trunc(coalesce(sum(Dipi_boli), 0))::INT AS Dipi_sum,
        trunc(CASE WHEN count(Dipi_boli) = count(*) THEN max(Dipi_boli) - min(Dipi_boli) END)::INT AS Dipi_range,
        trunc(max(kuss) FILTER (WHERE time = 0))::INT AS kuss_time0,
        trunc(max(kuss) FILTER (WHERE time = 1))::INT AS kuss_time1,
        trunc(max(kuss) FILTER (WHERE time = 2))::INT AS kuss_time2,
        trunc(max(faces) FILTER (WHERE time = 0))::INT AS faces_time0,
        trunc(max(faces) FILTER (WHERE time = 1))::INT AS faces_time1,
        trunc(max(faces) FILTER (WHERE time = 2))::INT AS faces_time2,
        trunc(max(ppmd) FILTER (WHERE time = 0))::INT AS ppmd_time0,
        trunc(max(ppmd) FILTER (WHERE time = 1))::INT AS ppmd_time1,
        trunc(max(ppmd) FILTER (WHERE time = 2))::INT AS ppmd_time2,
        trunc(max(Dipi_boli) FILTER (WHERE time = 0))::INT AS Dipi_time0,
        trunc(max(Dipi_boli) FILTER (WHERE time = 1))::INT AS Dipi_time1,
        trunc(max(Dipi_boli) FILTER (WHERE time = 2))::INT AS Dipi_time2
    FROM slots GROUP BY ID, day
)
SELECT daily.*,
    (CASE WHEN med.Metamizol > 0 THEN 1 ELSE med.Metamizol END)::INT AS Metamizol,
    (CASE WHEN med.Ibuprofen > 0 THEN 1 ELSE med.Ibuprofen END)::INT AS Ibuprofen,
    (CASE WHEN med.Paracetamol > 0 THEN 1 ELSE med.Paracetamol END)::INT AS Paracetamol,
    trunc(CASE WHEN fl.Infusion > 0 THEN 1 ELSE fl.Infusion END)::INT AS Infusion,
    greatest(fl.Erbrechen, fl.Vomex)::INT AS PONV
FROM daily LEFT JOIN med USING (ID, day) LEFT JOIN fl USING (ID, day)
