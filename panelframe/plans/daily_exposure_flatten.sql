-- Daily exposure flags flattened to one row per surgery.
WITH exposures AS (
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
), zeroed AS (
    SELECT ID, day, coalesce(Metamizol, 0) AS Metamizol, coalesce(Ibuprofen, 0) AS Ibuprofen, coalesce(Paracetamol, 0) AS Paracetamol, coalesce(Infusion, 0) AS Infusion, coalesce(PONV, 0) AS PONV FROM exposures
)
SELECT ID,
    max(Metamizol) FILTER (WHERE day = 0)::DOUBLE AS Metamizol_day0,
    max(Metamizol) FILTER (WHERE day = 1)::DOUBLE AS Metamizol_day1,
    max(Metamizol) FILTER (WHERE day = 2)::DOUBLE AS Metamizol_day2,
    max(Metamizol) FILTER (WHERE day = 3)::DOUBLE AS Metamizol_day3,
    min(Metamizol)::DOUBLE AS Metamizol_min,
    median(Metamizol)::DOUBLE AS Metamizol_median,
    max(Metamizol)::DOUBLE AS Metamizol_max,
    coalesce(sum(Metamizol), 0)::DOUBLE AS Metamizol_sum,
    (CASE WHEN count(Metamizol) = count(*) THEN max(Metamizol) - min(Metamizol) END)::DOUBLE AS Metamizol_range,
    max(Ibuprofen) FILTER (WHERE day = 0)::DOUBLE AS Ibuprofen_day0,
    max(Ibuprofen) FILTER (WHERE day = 1)::DOUBLE AS Ibuprofen_day1,
    max(Ibuprofen) FILTER (WHERE day = 2)::DOUBLE AS Ibuprofen_day2,
    max(Ibuprofen) FILTER (WHERE day = 3)::DOUBLE AS Ibuprofen_day3,
    min(Ibuprofen)::DOUBLE AS Ibuprofen_min,
    median(Ibuprofen)::DOUBLE AS Ibuprofen_median,
    max(Ibuprofen)::DOUBLE AS Ibuprofen_max,
    coalesce(sum(Ibuprofen), 0)::DOUBLE AS Ibuprofen_sum,
    (CASE WHEN count(Ibuprofen) = count(*) THEN max(Ibuprofen) - min(Ibuprofen) END)::DOUBLE AS Ibuprofen_range,
    max(Paracetamol) FILTER (WHERE day = 0)::DOUBLE AS Paracetamol_day0,
    max(Paracetamol) FILTER (WHERE day = 1)::DOUBLE AS Paracetamol_day1,
    max(Paracetamol) FILTER (WHERE day = 2)::DOUBLE AS Paracetamol_day2,
    max(Paracetamol) FILTER (WHERE day = 3)::DOUBLE AS Paracetamol_day3,
    min(Paracetamol)::DOUBLE AS Paracetamol_min,
    median(Paracetamol)::DOUBLE AS Paracetamol_median,
    max(Paracetamol)::DOUBLE AS Paracetamol_max,
    coalesce(sum(Paracetamol), 0)::DOUBLE AS Paracetamol_sum,
    (CASE WHEN count(Paracetamol) = count(*) THEN max(Paracetamol) - min(Paracetamol) END)::DOUBLE AS Paracetamol_range,
    max(Infusion) FILTER (WHERE day = 0)::DOUBLE AS Infusion_day0,
    max(Infusion) FILTER (WHERE day = 1)::DOUBLE AS Infusion_day1,
    max(Infusion) FILTER (WHERE day = 2)::DOUBLE AS Infusion_day2,
    max(Infusion) FILTER (WHERE day = 3)::DOUBLE AS Infusion_day3,
    min(Infusion)::DOUBLE AS Infusion_min,
    median(Infusion)::DOUBLE AS Infusion_median,
    max(Infusion)::DOUBLE AS Infusion_max,
    coalesce(sum(Infusion), 0)::DOUBLE AS Infusion_sum,
    (CASE WHEN count(Infusion) = count(*) THEN max(Infusion) - min(Infusion) END)::DOUBLE AS Infusion_range,
    max(PONV) FILTER (WHERE day = 0)::DOUBLE AS PONV_day0,
    max(PONV) FILTER (WHERE day = 1)::DOUBLE AS PONV_day1,
    max(PONV) FILTER (WHERE day = 2)::DOUBLE AS PONV_day2,
    max(PONV) FILTER (WHERE day = 3)::DOUBLE AS PONV_day3,
    min(PONV)::DOUBLE AS PONV_min,
    median(PONV)::DOUBLE AS PONV_median,
    max(PONV)::DOUBLE AS PONV_max,
    coalesce(sum(PONV), 0)::DOUBLE AS PONV_sum,
    (CASE WHEN count(PONV) = count(*) THEN max(PONV) - min(PONV) END)::DOUBLE AS PONV_range
FROM zeroed GROUP BY ID
