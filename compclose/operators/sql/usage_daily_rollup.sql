-- Daily usage per customer.
SELECT customer_external_id, usage_date, count(*) AS events,
       sum(round(usage_amount::DECIMAL(38,10), 4))::DECIMAL(38,4) AS usage_amount,
       count(*) FILTER (WHERE usage_amount < 0) AS negative_events,
       max(ingest_ts) AS last_ingest_ts
FROM raw_usage GROUP BY 1, 2
