-- First arrival of each invoice line key.
SELECT invoice_line_id, customer_external_id, invoice_date, amount, currency, ingest_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_line_id ORDER BY ingest_ts, amount DESC NULLS LAST,
                               customer_external_id NULLS FIRST, invoice_date NULLS FIRST, currency NULLS FIRST) AS rn
  FROM raw_invoices WHERE invoice_line_id IS NOT NULL
) WHERE rn = 1
