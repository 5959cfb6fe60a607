-- Current row per invoice line key with the number of raw copies.
SELECT invoice_line_id, customer_external_id, invoice_date, amount, currency, ingest_ts, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY invoice_line_id) AS copies,
         row_number() OVER (PARTITION BY invoice_line_id ORDER BY ingest_ts DESC, amount DESC NULLS LAST,
                            customer_external_id NULLS FIRST, invoice_date NULLS FIRST, currency NULLS FIRST) AS rn
  FROM raw_invoices WHERE invoice_line_id IS NOT NULL
) WHERE rn = 1
