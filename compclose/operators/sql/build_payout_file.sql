-- Payout per period and employee: earnings plus approved adjustments.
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
  SELECT rep_id, bool_or(employee_id IS NOT NULL) AS mapped, bool_or(active_flag = false) AS inactive,
         min(termination_date) AS first_term
  FROM raw_employees WHERE rep_id IS NOT NULL GROUP BY 1
),
elig AS (
  SELECT c.* FROM credit c
  LEFT JOIN hr h ON h.rep_id = c.rep_id
  JOIN comp_periods p ON p.comp_period_id = c.comp_period_id
  WHERE coalesce(h.mapped, false) AND NOT coalesce(h.inactive, false)
    AND NOT coalesce(h.first_term < p.period_start, false)
),
rc AS (
  SELECT comp_period_id, rep_id,
         coalesce(sum(credit) FILTER (WHERE split_type = 'Revenue'), 0) AS nb,
         coalesce(sum(credit) FILTER (WHERE split_type = 'Overlay'), 0) AS ov
  FROM elig WHERE split_type IN ('Revenue', 'Overlay') GROUP BY 1, 2
),
pl AS (
  SELECT rc.comp_period_id, rc.rep_id,
         arg_min(a.value, (-(a.effective_start - DATE '1970-01-01'), a.assignment_id)) AS plan_id
  FROM rc JOIN comp_periods p USING (comp_period_id)
  JOIN rep_assignments a ON a.rep_id = rc.rep_id AND a.kind = 'plan'
   AND a.effective_start <= p.period_end AND (a.effective_end IS NULL OR a.effective_end >= p.period_end)
  GROUP BY 1, 2
),
tiers AS (
  SELECT DISTINCT plan_id, component, tier_from::DECIMAL(24,8) AS tf, tier_to::DECIMAL(24,8) AS tt,
         rate_pct::DECIMAL(12,6) AS rate, threshold::DECIMAL(24,8) AS th, period_cap::DECIMAL(24,8) AS cap
  FROM comp_plans
),
comp AS (
  SELECT rc.comp_period_id, rc.rep_id, pl.plan_id, 'new_business' AS component, rc.nb::DECIMAL(24,8) AS c
  FROM rc LEFT JOIN pl USING (comp_period_id, rep_id)
  UNION ALL
  SELECT rc.comp_period_id, rc.rep_id, pl.plan_id, 'overlay', rc.ov::DECIMAL(24,8)
  FROM rc LEFT JOIN pl USING (comp_period_id, rep_id)
),
pay AS (
  SELECT comp.comp_period_id, comp.rep_id,
         sum(CASE WHEN comp.c > t.th
                  THEN (t.rate * 0.01)::DECIMAL(14,8) * greatest(0, least(comp.c, coalesce(t.tt, comp.c)) - t.tf)::DECIMAL(24,8)
                  ELSE 0 END) AS gross,
         min(t.cap) AS cap
  FROM comp JOIN tiers t ON t.plan_id = comp.plan_id AND t.component = comp.component
  GROUP BY 1, 2
),
earnings AS (
  SELECT rc.comp_period_id, rc.rep_id, pl.plan_id, rc.nb::DECIMAL(38,6) AS new_business_credit,
         rc.ov::DECIMAL(38,6) AS overlay_credit,
         CASE WHEN pl.plan_id IS NOT NULL THEN
           round(CASE WHEN pay.cap IS NULL THEN coalesce(pay.gross, 0) ELSE least(coalesce(pay.gross, 0), pay.cap) END, 2)::DECIMAL(18,2)
         END AS earned
  FROM rc LEFT JOIN pl USING (comp_period_id, rep_id) LEFT JOIN pay USING (comp_period_id, rep_id)
),
emp AS (
  SELECT rep_id, arg_min(employee_id, (-epoch_us(ingest_ts), employee_id)) AS employee_id
  FROM raw_employees WHERE employee_id IS NOT NULL AND rep_id IS NOT NULL GROUP BY 1
),
adj AS (SELECT DISTINCT ON (adjustment_id) * FROM adjustments),
per_rep AS (
  SELECT comp_period_id, rep_id, sum(e) AS e, sum(a) AS a FROM (
    SELECT comp_period_id, rep_id, coalesce(earned, 0) AS e, 0 AS a FROM earnings
    UNION ALL
    SELECT comp_period_id, rep_id, 0, coalesce(round(amount::DECIMAL(38,10), 2), 0)
    FROM adj WHERE approved AND trim(coalesce(approved_by, '')) <> ''
  ) GROUP BY 1, 2
)
SELECT r.comp_period_id, m.employee_id, sum(r.e)::DECIMAL(38,2) AS earned_amount,
       sum(r.a)::DECIMAL(38,2) AS adjustment_amount, sum(r.e + r.a)::DECIMAL(38,2) AS payout_amount
FROM per_rep r JOIN emp m USING (rep_id) GROUP BY 1, 2
