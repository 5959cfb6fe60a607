-- Usage that arrived after each locked period's lock against its paid earnings.
WITH late AS (
  SELECT p.comp_period_id, sum(round(u.usage_amount::DECIMAL(38,10), 4)) AS late_amt
  FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
  WHERE p.lock_ts IS NOT NULL AND u.ingest_ts > p.lock_ts GROUP BY 1
),
earn AS (
  SELECT comp_period_id, sum(round(earned_paid::DECIMAL(38,10), 2))::DECIMAL(38,2) AS period_earnings
  FROM payouts GROUP BY 1
)
SELECT p.comp_period_id, coalesce(l.late_amt, 0)::DECIMAL(38,4) AS late_usage_amount,
       e.period_earnings,
       coalesce(l.late_amt, 0) * 100 > e.period_earnings * 1.0 AS flagged
FROM comp_periods p LEFT JOIN late l USING (comp_period_id) LEFT JOIN earn e USING (comp_period_id)
WHERE p.lock_ts IS NOT NULL
