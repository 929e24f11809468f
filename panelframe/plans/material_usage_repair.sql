-- Monthly usage, repaired from year-to-date totals and the following year's reports.
WITH latest AS (
    SELECT * REPLACE (lower(trim(type, ' ')) AS type) FROM material_reports
    QUALIFY row_number() OVER (PARTITION BY district, data_type, material_type, lower(trim(type, ' ')), year, month
        ORDER BY received_at DESC NULLS LAST, report_id DESC NULLS LAST) = 1
),
compared AS (
    SELECT a.*, coalesce(CASE WHEN a.month = 1 THEN a.ytd_current ELSE a.ytd_current - b.ytd_current END, c.month_prior_year) AS expected
    FROM latest a
    LEFT JOIN latest b ON b.year = a.year AND b.month = a.month - 1 AND b.type IS NOT DISTINCT FROM a.type AND b.district IS NOT DISTINCT FROM a.district
        AND b.data_type IS NOT DISTINCT FROM a.data_type AND b.material_type IS NOT DISTINCT FROM a.material_type
    LEFT JOIN latest c ON c.year = a.year + 1 AND c.month = a.month AND c.type IS NOT DISTINCT FROM a.type AND c.district IS NOT DISTINCT FROM a.district
        AND c.data_type IS NOT DISTINCT FROM a.data_type AND c.material_type IS NOT DISTINCT FROM a.material_type
),
judged AS (
    SELECT *, CASE WHEN month_current IS NULL THEN if(expected IS NULL, 'missing', 'filled') WHEN abs(month_current - expected) > 2 THEN 'corrected' ELSE 'kept' END AS status
    FROM compared
)
SELECT district, data_type, material_type, type, year, month, month_current AS reported,
    CASE WHEN status IN ('filled', 'corrected') THEN expected ELSE month_current END AS repaired, status
FROM judged
