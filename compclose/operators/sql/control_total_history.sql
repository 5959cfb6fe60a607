-- Spine totals of two runs, r1 and r2, stacked with their run id.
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
s1 AS (
  SELECT p.comp_period_id, count(o.oppty_id) AS row_count,
         sum(round(o.amount::DECIMAL(38,10), 2))::DECIMAL(38,6) AS total_amount
  FROM comp_periods p LEFT JOIN raw_opportunities o
    ON o.is_closed_won AND o.close_date BETWEEN p.period_start AND p.period_end
  GROUP BY 1
),
s2 AS (
  SELECT p.comp_period_id, count(d.oppty_id) AS row_count, sum(d.amount)::DECIMAL(38,6) AS total_amount
  FROM comp_periods p LEFT JOIN deals d USING (comp_period_id) GROUP BY 1
),
s3 AS (
  SELECT p.comp_period_id, count(c.oppty_id) AS row_count, sum(c.credit)::DECIMAL(38,6) AS total_amount
  FROM comp_periods p LEFT JOIN credit c USING (comp_period_id) GROUP BY 1
),
st AS (
  SELECT comp_period_id, 'SFDC_CLOSED_WON_RAW' AS stage, 1 AS stage_order, row_count, total_amount FROM s1
  UNION ALL SELECT comp_period_id, 'CURATED_OPPORTUNITY_FACT', 2, row_count, total_amount FROM s2
  UNION ALL SELECT comp_period_id, 'CREDITED_SPLIT_PROXY', 3, row_count, total_amount FROM s3
),
spine AS (
  SELECT comp_period_id, stage, row_count, total_amount,
         (total_amount - lag(total_amount) OVER (PARTITION BY comp_period_id ORDER BY stage_order))::DECIMAL(38,6) AS variance_to_prev
  FROM st
)
SELECT r.run_id, s.* FROM (VALUES ('r1'), ('r2')) r(run_id) CROSS JOIN spine s
