-- Daily non-opioid analgesics in mg/kg; each source truncated before the daily sum.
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
