-- Invoice line keys seen more than once, with copies and summed amount.
SELECT invoice_line_id, count(*) AS dup_count,
       sum(round(amount::DECIMAL(38,10), 2))::DECIMAL(38,2) AS dup_amount
FROM raw_invoices GROUP BY 1 HAVING count(*) > 1
