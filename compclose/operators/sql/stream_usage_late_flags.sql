-- Usage events and late events per period after the whole stream.
SELECT p.comp_period_id, count(*) AS events,
       count(*) FILTER (WHERE u.ingest_ts > (u.usage_date + 1)::TIMESTAMP + INTERVAL 48 HOUR) AS late_events,
       coalesce(sum(round(u.usage_amount::DECIMAL(38,10), 4))
                FILTER (WHERE u.ingest_ts > (u.usage_date + 1)::TIMESTAMP + INTERVAL 48 HOUR), 0)::DECIMAL(38,4) AS late_amount
FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
GROUP BY 1
