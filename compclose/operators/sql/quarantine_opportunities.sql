-- Curated deal rows with a hold flag for missing splits or lines.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
f AS (
  SELECT d.*,
    NOT EXISTS (SELECT 1 FROM raw_splits s WHERE s.oppty_id = d.oppty_id AND s.split_pct IS NOT NULL) AS ns,
    NOT EXISTS (SELECT 1 FROM opportunity_lines l WHERE l.oppty_id = d.oppty_id) AS nl
  FROM deals d
)
SELECT comp_period_id, oppty_id, account_id, close_date, amount, currency, ns OR nl AS held,
       CASE WHEN ns AND nl THEN 'splits,lines' WHEN ns THEN 'splits' WHEN nl THEN 'lines' END AS reason
FROM f
