-- Curated deals with no split percentage or no product line.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
d AS (SELECT DISTINCT comp_period_id, oppty_id FROM deals)
SELECT comp_period_id, oppty_id, 'splits' AS missing FROM d
WHERE NOT EXISTS (SELECT 1 FROM raw_splits s WHERE s.oppty_id = d.oppty_id AND s.split_pct IS NOT NULL)
UNION ALL
SELECT comp_period_id, oppty_id, 'lines' FROM d
WHERE NOT EXISTS (SELECT 1 FROM opportunity_lines l WHERE l.oppty_id = d.oppty_id)
