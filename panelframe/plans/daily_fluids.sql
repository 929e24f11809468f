-- Daily oral and infused fluid per kg, and nausea flags.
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
