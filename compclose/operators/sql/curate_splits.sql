-- Every pair of a raw split and a curated deal row of the same deal.
WITH deals AS (
  SELECT o.oppty_id, p.comp_period_id
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
)
SELECT s.oppty_id, s.rep_id, s.split_type,
       round(s.split_pct::DECIMAL(38,10), 4)::DECIMAL(9,4) AS split_pct,
       d.comp_period_id
FROM raw_splits s JOIN deals d ON d.oppty_id = s.oppty_id
