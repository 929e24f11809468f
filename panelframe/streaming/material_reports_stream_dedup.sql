-- First report of every resubmitted group: earliest received_at, then smallest report_id.
SELECT * FROM material_reports
QUALIFY row_number() OVER (PARTITION BY district, data_type, material_type, year, month, type ORDER BY received_at, report_id) = 1
