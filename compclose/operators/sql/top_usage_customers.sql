-- Ten customers with the most usage per period.
WITH per AS (
  SELECT p.comp_period_id, u.customer_external_id,
         sum(round(u.usage_amount::DECIMAL(38,10), 4))::DECIMAL(38,4) AS usage_amount, count(*) AS events
  FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
  WHERE u.customer_external_id IS NOT NULL
  GROUP BY 1, 2 HAVING sum(u.usage_amount) IS NOT NULL
)
SELECT * FROM (
  SELECT comp_period_id,
         row_number() OVER (PARTITION BY comp_period_id ORDER BY usage_amount DESC, customer_external_id)::INTEGER AS rank,
         customer_external_id, usage_amount, events
  FROM per) WHERE rank <= 10
