-- Baseline attributes with gaps filled by column means, prefixed NR_.
WITH baseline AS (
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
)
SELECT ID, trunc(coalesce(Age_in_months, avg(Age_in_months) OVER ()))::INT AS NR_Age_in_months, trunc(coalesce(Gender, avg(Gender) OVER ()))::INT AS NR_Gender, trunc(coalesce(Weight, avg(Weight) OVER ()))::INT AS NR_Weight, trunc(coalesce(FA_Assistenzarzt, avg(FA_Assistenzarzt) OVER ()))::INT AS NR_FA_Assistenzarzt, trunc(coalesce(Fieber, avg(Fieber) OVER ()))::INT AS NR_Fieber, trunc(coalesce(Nachblutung, avg(Nachblutung) OVER ()))::INT AS NR_Nachblutung, trunc(coalesce(Umstechungen, avg(Umstechungen) OVER ()))::INT AS NR_Umstechungen, trunc(coalesce(Entlassungtag, avg(Entlassungtag) OVER ()))::INT AS NR_Entlassungtag, trunc(coalesce("Dipi_Indik.nicht_erhalten", avg("Dipi_Indik.nicht_erhalten") OVER ()))::INT AS NR_Indikation_aber_nicht
FROM baseline
