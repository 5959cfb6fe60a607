-- Rows per curated fact and period.
WITH d AS (
  SELECT o.oppty_id, p.comp_period_id
  FROM raw_opportunities o JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
)
SELECT 'reps' AS fact, NULL::VARCHAR AS comp_period_id, count(*) AS row_count FROM raw_employees
UNION ALL SELECT 'opportunities', comp_period_id, count(*) FROM d GROUP BY 2
UNION ALL SELECT 'splits', d.comp_period_id, count(*) FROM raw_splits s JOIN d ON d.oppty_id = s.oppty_id GROUP BY 2
