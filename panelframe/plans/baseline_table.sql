-- Baseline attributes per surgery, truncated toward zero.
WITH ingest AS (
    SELECT pseudonym || '::' || strftime(datum, '%Y-%m-%d') AS ID, *
    FROM study_export
    QUALIFY row_number() OVER (PARTITION BY pseudonym, datum ORDER BY exported_at DESC, nr DESC) = 1
)
SELECT ID,
    trunc(alter_monate)::INT AS Age_in_months, trunc(geschlecht)::INT AS Gender, trunc(gewicht)::INT AS Weight,
    trunc(fa_assistenzarzt)::INT AS FA_Assistenzarzt, trunc(fieber)::INT AS Fieber, trunc(nachblutung)::INT AS Nachblutung,
    trunc(anz_der_umstechungen)::INT AS Umstechungen, trunc(entlassungtag_post_op)::INT AS Entlassungtag,
    trunc(dipi_0nein_1ja)::INT AS Dipidolor_01, trunc(haufigkeit_der_dipigabe)::INT AS Sum_Dipigabe,
    trunc(indikation_fur_dipi_aber_nicht_erhalten)::INT AS "Dipi_Indik.nicht_erhalten"
FROM ingest
