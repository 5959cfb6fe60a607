-- Curated bookings per period against the previous period.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
b AS (
  SELECT p.comp_period_id, p.period_start, coalesce(sum(d.amount), 0)::DECIMAL(38,2) AS booked
  FROM comp_periods p LEFT JOIN deals d USING (comp_period_id) GROUP BY 1, 2
),
w AS (SELECT *, lag(booked) OVER (ORDER BY period_start, comp_period_id) AS prev FROM b)
SELECT comp_period_id, booked, prev::DECIMAL(38,2) AS prev_booked,
       (booked - prev)::DECIMAL(38,2) AS change,
       CASE WHEN prev <> 0 THEN 100.0 * (booked - prev)::DOUBLE / prev::DOUBLE END AS change_pct
FROM w
