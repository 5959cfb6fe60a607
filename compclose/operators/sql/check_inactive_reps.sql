-- Split rows credited to unmapped, inactive or previously terminated reps.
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
SELECT s.comp_period_id, s.oppty_id, s.rep_id, e.employee_id, e.active_flag, e.termination_date
FROM splits s LEFT JOIN raw_employees e ON e.rep_id = s.rep_id
WHERE e.employee_id IS NULL OR e.active_flag = false OR e.termination_date < s.period_start
