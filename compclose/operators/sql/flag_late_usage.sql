-- Usage rows that arrived more than 48 hours after their day ended.
SELECT usage_event_id, customer_external_id, usage_date, usage_amount, ingest_ts,
       CAST(trunc((epoch_us(ingest_ts) - epoch_us((usage_date + 1)::TIMESTAMP)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM raw_usage
WHERE ingest_ts > (usage_date + 1)::TIMESTAMP + INTERVAL 48 HOUR
