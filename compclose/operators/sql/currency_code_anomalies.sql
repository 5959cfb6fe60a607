-- Currency values that are missing or not three upper-case letters, per source.
SELECT 'raw_opportunities' AS source, currency, count(*) AS row_count FROM raw_opportunities
WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Z][A-Z][A-Z]') GROUP BY 1, 2
UNION ALL
SELECT 'raw_invoices', currency, count(*) FROM raw_invoices
WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Z][A-Z][A-Z]') GROUP BY 1, 2
