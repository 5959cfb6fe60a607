-- Materiality of each adjustment: amount, share of period payout, or VP+ participant.
WITH a AS (SELECT DISTINCT ON (adjustment_id) * FROM adjustments),
pt AS (
  SELECT comp_period_id,
         sum(coalesce(round(earned_paid::DECIMAL(38,10), 2), 0) + coalesce(round(adjustment_paid::DECIMAL(38,10), 2), 0))::DECIMAL(38,2) AS payout_total
  FROM payouts GROUP BY 1
),
vp AS (
  SELECT DISTINCT a.rep_id, p.comp_period_id
  FROM a JOIN comp_periods p ON p.comp_period_id = a.comp_period_id
  JOIN rep_assignments r ON r.rep_id = a.rep_id AND r.kind = 'plan'
   AND r.effective_start <= p.period_end AND (r.effective_end IS NULL OR r.effective_end >= p.period_start)
  JOIN comp_plans c ON c.plan_id = r.value AND c.is_vp_plus
)
SELECT a.adjustment_id, a.comp_period_id, a.rep_id,
       round(abs(a.amount)::DECIMAL(38,10), 2)::DECIMAL(18,2) AS impact, pt.payout_total,
       vp.rep_id IS NOT NULL AS vp_plus,
       coalesce(round(abs(a.amount)::DECIMAL(38,10), 2) >= 10000, false)
         OR coalesce(round(abs(a.amount)::DECIMAL(38,10), 2) * 100 > pt.payout_total * 2, false)
         OR vp.rep_id IS NOT NULL AS material
FROM a LEFT JOIN pt ON pt.comp_period_id = a.comp_period_id
LEFT JOIN vp ON vp.rep_id = a.rep_id AND vp.comp_period_id = a.comp_period_id
