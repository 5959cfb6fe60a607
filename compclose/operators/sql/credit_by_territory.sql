-- Credit per period and the rep's territory on the close date.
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
terr AS (
  SELECT c.rep_id, c.close_date,
         arg_min(a.value, (-(a.effective_start - DATE '1970-01-01'), a.assignment_id)) AS territory
  FROM (SELECT DISTINCT rep_id, close_date FROM credit) c
  JOIN rep_assignments a
    ON a.rep_id = c.rep_id AND a.kind = 'territory'
   AND a.effective_start <= c.close_date
   AND (a.effective_end IS NULL OR a.effective_end >= c.close_date)
  GROUP BY 1, 2
)
SELECT c.comp_period_id, t.territory, sum(c.credit)::DECIMAL(38,6) AS credit, count(*) AS credit_rows
FROM credit c LEFT JOIN terr t ON t.rep_id = c.rep_id AND t.close_date = c.close_date
GROUP BY 1, 2
