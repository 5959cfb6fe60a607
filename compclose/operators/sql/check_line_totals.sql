-- Curated deals whose distinct product lines do not add up to the amount.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
d AS (SELECT DISTINCT comp_period_id, oppty_id, amount FROM deals),
l AS (
  SELECT oppty_id, sum(amt)::DECIMAL(38,2) AS line_total FROM (
    SELECT DISTINCT oppty_id, line_id, round(amount::DECIMAL(38,10), 2) AS amt FROM opportunity_lines)
  GROUP BY 1
)
SELECT d.comp_period_id, d.oppty_id, d.amount, l.line_total,
       (l.line_total - d.amount)::DECIMAL(38,2) AS difference
FROM d JOIN l USING (oppty_id)
WHERE d.amount IS NULL OR abs(l.line_total - d.amount) > 0.01
