-- Per-slot rescue-opioid panel: first dose in µg/kg and a repeat-dose flag.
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
