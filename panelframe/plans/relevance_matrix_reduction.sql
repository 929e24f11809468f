-- Reduced squared-correlation matrix of the nine mean-imputed baseline features.
WITH ingest AS (
    SELECT pseudonym || '::' || strftime(datum, '%Y-%m-%d') AS ID, *
    FROM study_export
    QUALIFY row_number() OVER (PARTITION BY pseudonym, datum ORDER BY exported_at DESC, nr DESC) = 1
),
base AS (
    SELECT ID,
        trunc(alter_monate)::INT AS a1, trunc(geschlecht)::INT AS a2, trunc(gewicht)::INT AS a3,
        trunc(fa_assistenzarzt)::INT AS a4, trunc(fieber)::INT AS a5, trunc(nachblutung)::INT AS a6,
        trunc(anz_der_umstechungen)::INT AS a7, trunc(entlassungtag_post_op)::INT AS a8,
        trunc(indikation_fur_dipi_aber_nicht_erhalten)::INT AS a9
    FROM ingest
),
nr AS (
    SELECT ID,
        trunc(coalesce(a1, avg(a1) OVER ()))::INT AS NR_Age_in_months,
        trunc(coalesce(a2, avg(a2) OVER ()))::INT AS NR_Gender,
        trunc(coalesce(a3, avg(a3) OVER ()))::INT AS NR_Weight,
        trunc(coalesce(a4, avg(a4) OVER ()))::INT AS NR_FA_Assistenzarzt,
        trunc(coalesce(a5, avg(a5) OVER ()))::INT AS NR_Fieber,
        trunc(coalesce(a6, avg(a6) OVER ()))::INT AS NR_Nachblutung,
        trunc(coalesce(a7, avg(a7) OVER ()))::INT AS NR_Umstechungen,
        trunc(coalesce(a8, avg(a8) OVER ()))::INT AS NR_Entlassungtag,
        trunc(coalesce(a9, avg(a9) OVER ()))::INT AS NR_Indikation_aber_nicht
    FROM base
),
long AS (UNPIVOT nr ON COLUMNS(* EXCLUDE (ID)) INTO NAME feature VALUE v),
pairs AS (
    SELECT t.feature AS target, p.feature AS predictor,
        CASE WHEN t.feature = p.feature THEN NULL
             WHEN var_pop(t.v) > 0 AND var_pop(p.v) > 0 THEN power(corr(t.v, p.v), 2) END AS score
    FROM long t JOIN long p ON t.ID = p.ID
    GROUP BY t.feature, p.feature
),
col_mean AS (SELECT predictor AS feature, avg(score) AS feature_wise FROM pairs GROUP BY predictor),
row_mean AS (SELECT target AS feature, avg(score) AS predictor_wise FROM pairs GROUP BY target),
product AS (SELECT feature, feature_wise * predictor_wise AS product FROM col_mean JOIN row_mean USING (feature)),
kept AS (
    SELECT feature FROM (SELECT feature, rank() OVER (ORDER BY product DESC) AS rk FROM product WHERE product IS NOT NULL)
    WHERE rk <= 0.5 * (SELECT count(*) FROM product)
)
SELECT target, predictor, score FROM pairs
WHERE target IN (SELECT feature FROM kept) AND predictor IN (SELECT feature FROM kept)
