-- Credit rows with eligibility and the first exclusion reason.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
splits AS (
  SELECT s.oppty_id, s.rep_id, s.split_type, d.comp_period_id,
         round(s.split_pct::DECIMAL(38,10), 4)::DECIMAL(9,4) AS split_pct
  FROM raw_splits s JOIN deals d ON d.oppty_id = s.oppty_id
),
credit AS (
  SELECT s.comp_period_id, s.oppty_id, s.rep_id, s.split_type, s.split_pct,
         d.close_date, d.account_id, d.currency, d.amount,
         d.amount::DECIMAL(20,2) * s.split_pct::DECIMAL(10,4) * 0.01::DECIMAL(3,2) AS credit
  FROM splits s
  JOIN deals d ON d.comp_period_id = s.comp_period_id AND d.oppty_id = s.oppty_id
),
hr AS (
  SELECT rep_id,
         bool_or(employee_id IS NOT NULL) AS mapped,
         bool_or(active_flag = false) AS inactive,
         min(termination_date) AS first_term
  FROM raw_employees WHERE rep_id IS NOT NULL GROUP BY 1
),
r AS (
  SELECT c.*, CASE
      WHEN NOT coalesce(h.mapped, false) THEN 'unmapped'
      WHEN coalesce(h.inactive, false) THEN 'inactive'
      WHEN coalesce(h.first_term < p.period_start, false) THEN 'terminated'
    END AS reason
  FROM credit c
  LEFT JOIN hr h ON h.rep_id = c.rep_id
  LEFT JOIN comp_periods p ON p.comp_period_id = c.comp_period_id
)
SELECT comp_period_id, oppty_id, rep_id, split_type, credit::DECIMAL(38,6) AS credit,
       reason IS NULL AS eligible, reason
FROM r
