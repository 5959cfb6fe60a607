-- Rows staged per raw extract: every delivered row.
SELECT 'raw_opportunities' AS table_name, count(*) AS row_count FROM raw_opportunities
UNION ALL SELECT 'raw_splits', count(*) FROM raw_splits
UNION ALL SELECT 'raw_employees', count(*) FROM raw_employees
UNION ALL SELECT 'raw_invoices', count(*) FROM raw_invoices
UNION ALL SELECT 'raw_usage', count(*) FROM raw_usage
