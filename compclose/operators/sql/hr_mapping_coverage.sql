-- Share of credited reps per period mapped to an active HR employee id.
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
),
cr AS (SELECT DISTINCT comp_period_id, rep_id FROM splits WHERE rep_id IS NOT NULL),
m AS (SELECT DISTINCT rep_id FROM raw_employees WHERE employee_id IS NOT NULL AND active_flag),
per AS (
  SELECT cr.comp_period_id, count(*) AS credited, count(m.rep_id) AS mapped
  FROM cr LEFT JOIN m ON m.rep_id = cr.rep_id GROUP BY 1
)
SELECT p.comp_period_id, coalesce(credited, 0)::BIGINT AS credited_reps,
       coalesce(mapped, 0)::BIGINT AS mapped_reps,
       CASE WHEN coalesce(credited, 0) > 0 THEN 100.0 * mapped / credited END::DOUBLE AS coverage_pct,
       coalesce(mapped, 0) = coalesce(credited, 0) AS passes
FROM comp_periods p LEFT JOIN per USING (comp_period_id)
