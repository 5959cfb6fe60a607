-- Stage two of the spine: curated deal rows per period.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
)
SELECT p.comp_period_id, 'CURATED_OPPORTUNITY_FACT' AS stage, count(d.oppty_id) AS row_count,
       sum(d.amount)::DECIMAL(38,6) AS total_amount
FROM comp_periods p LEFT JOIN deals d USING (comp_period_id)
GROUP BY 1
