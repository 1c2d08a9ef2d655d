-- Distinct texts of each target cast to text and trimmed of U+0020 only (table mode).
WITH texts AS (
    SELECT 'package_name' AS column_name, trim(package_name, ' ') AS raw_value FROM tender_packages
    UNION ALL
    SELECT 'status', trim(status, ' ') FROM tender_packages
    UNION ALL
    SELECT 'fiscal_year', trim(CAST(fiscal_year AS VARCHAR), ' ') FROM tender_packages
    UNION ALL
    SELECT 'budget', trim(CAST(budget AS VARCHAR), ' ') FROM tender_packages
)
SELECT DISTINCT column_name, raw_value
FROM texts
WHERE raw_value IS NOT NULL AND raw_value <> ''
