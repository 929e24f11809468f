-- Mean use of three materials per date, each district scaled to 0 to 1.
WITH series AS (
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
),
long AS (
    SELECT district, date, unnest(['malt_and_malt_products', 'sugar_and_syrups', 'hops_dry']) AS material,
        unnest([malt_and_malt_products, sugar_and_syrups, hops_dry]) AS used
    FROM series
),
scaled AS (
    SELECT *, (used - min(used) OVER w) / nullif(max(used) OVER w - min(used) OVER w, 0) AS share
    FROM long WINDOW w AS (PARTITION BY district, material)
)
SELECT date, material, count(share) AS districts, avg(share) AS mean_scaled FROM scaled GROUP BY date, material
