-- Usage rows and amount per period and arrival-lag bucket.
WITH u AS (
  SELECT p.comp_period_id, u.usage_amount,
         epoch_us(u.ingest_ts) - epoch_us((u.usage_date + 1)::TIMESTAMP) AS lag_us
  FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
)
SELECT comp_period_id,
       CASE WHEN lag_us < 0 THEN 'negative'
            WHEN lag_us < 24 * 3600000000 THEN '0-24h'
            WHEN lag_us <= 48 * 3600000000 THEN '24-48h'
            WHEN lag_us <= 72 * 3600000000 THEN '48-72h'
            WHEN lag_us <= 168 * 3600000000 THEN '72h-7d'
            ELSE 'over_7d' END AS lag_bucket,
       count(*) AS row_count,
       sum(round(usage_amount::DECIMAL(38,10), 4))::DECIMAL(38,4) AS usage_amount
FROM u GROUP BY 1, 2
