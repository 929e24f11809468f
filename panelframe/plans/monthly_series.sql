-- Monthly usage of three materials per district, latest report per month and material.
WITH kept AS (
    SELECT *, make_date(year, month, 1) AS date
    FROM material_reports
    WHERE type IN ('Malt and malt products', 'Sugar and syrups', 'Hops (dry)')
      AND year < 2016
      AND NOT (month = 12 AND year IN (2014, 2015))
),
latest AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY district, date, type ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT district, date,
    max(month_current) FILTER (WHERE type = 'Malt and malt products') AS malt_and_malt_products,
    max(month_current) FILTER (WHERE type = 'Sugar and syrups') AS sugar_and_syrups,
    max(month_current) FILTER (WHERE type = 'Hops (dry)') AS hops_dry
FROM latest
GROUP BY district, date
