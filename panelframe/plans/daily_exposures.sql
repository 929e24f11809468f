-- Daily 0/1 exposure flags: medication and fluid tables full-joined on (ID, day).
WITH med AS (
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

)
SELECT coalesce(med.ID, fl.ID) AS ID, coalesce(med.day, fl.day) AS day,
    CASE WHEN Metamizol > 0 THEN 1 WHEN Metamizol <= 0 THEN 0 END AS Metamizol,
    CASE WHEN Ibuprofen > 0 THEN 1 WHEN Ibuprofen <= 0 THEN 0 END AS Ibuprofen,
    CASE WHEN Paracetamol > 0 THEN 1 WHEN Paracetamol <= 0 THEN 0 END AS Paracetamol,
    CASE WHEN Infusion > 0 THEN 1 WHEN Infusion <= 0 THEN 0 END AS Infusion,
    greatest(CASE WHEN Erbrechen > 0 THEN 1 WHEN Erbrechen <= 0 THEN 0 END,
             CASE WHEN Vomex > 0 THEN 1 WHEN Vomex <= 0 THEN 0 END) AS PONV
FROM med FULL JOIN fl ON med.ID = fl.ID AND med.day = fl.day
