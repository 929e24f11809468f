-- Pounds used per material type over all reports, largest first.
SELECT type, coalesce(sum(month_current), 0)::DOUBLE AS n
FROM material_reports
GROUP BY type
ORDER BY n DESC
