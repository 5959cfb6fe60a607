-- Rows of each raw table ingested by each locked period's lock.
WITH t AS (
  SELECT 'raw_opportunities' AS table_name, ingest_ts FROM raw_opportunities
  UNION ALL SELECT 'raw_splits', ingest_ts FROM raw_splits
  UNION ALL SELECT 'raw_employees', ingest_ts FROM raw_employees
  UNION ALL SELECT 'raw_invoices', ingest_ts FROM raw_invoices
  UNION ALL SELECT 'raw_usage', ingest_ts FROM raw_usage
),
names AS (SELECT DISTINCT table_name FROM t)
SELECT p.comp_period_id, n.table_name, count(t.ingest_ts) AS row_count, max(t.ingest_ts) AS max_ingest_ts
FROM comp_periods p CROSS JOIN names n
LEFT JOIN t ON t.table_name = n.table_name AND t.ingest_ts <= p.lock_ts
WHERE p.lock_ts IS NOT NULL
GROUP BY 1, 2
