-- Credited reps with no plan assignment covering their period's end.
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
SELECT s.comp_period_id, s.rep_id, count(*) AS credit_rows
FROM splits s JOIN comp_periods p ON p.comp_period_id = s.comp_period_id
WHERE s.rep_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM rep_assignments a
  WHERE a.rep_id = s.rep_id AND a.kind = 'plan' AND a.effective_start <= p.period_end
    AND (a.effective_end IS NULL OR a.effective_end >= p.period_end))
GROUP BY 1, 2
