-- Deals whose split percentages (all types) miss 100 by more than 0.01.
WITH deals AS (
  SELECT o.oppty_id, p.comp_period_id, p.period_start
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
splits AS (
  SELECT s.oppty_id, s.rep_id, s.split_type, d.comp_period_id, d.period_start,
         round(s.split_pct::DECIMAL(38,10), 4)::DECIMAL(9,4) AS split_pct
  FROM raw_splits s JOIN deals d ON d.oppty_id = s.oppty_id
)
SELECT comp_period_id, oppty_id, sum(split_pct)::DECIMAL(38,4) AS total_split_pct
FROM splits GROUP BY 1, 2
HAVING abs(sum(split_pct) - 100) > 0.01
