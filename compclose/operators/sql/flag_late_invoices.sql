-- Billing lines that arrived more than 48 hours after their day ended.
SELECT invoice_line_id, customer_external_id, invoice_date, amount, ingest_ts,
       CAST(trunc((epoch_us(ingest_ts) - epoch_us((invoice_date + 1)::TIMESTAMP)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM raw_invoices
WHERE ingest_ts > (invoice_date + 1)::TIMESTAMP + INTERVAL 48 HOUR
