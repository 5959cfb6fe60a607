-- Five accounts with the largest curated bookings per period.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
per AS (
  SELECT comp_period_id, account_id, sum(amount)::DECIMAL(38,2) AS booked, count(*) AS deal_rows
  FROM deals WHERE account_id IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL
)
SELECT * FROM (
  SELECT comp_period_id,
         row_number() OVER (PARTITION BY comp_period_id ORDER BY booked DESC, account_id)::INTEGER AS rank,
         account_id, booked, deal_rows
  FROM per) WHERE rank <= 5
