-- The spine per period and deal currency.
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
raw AS (
  SELECT p.comp_period_id, o.currency, round(o.amount::DECIMAL(38,10), 2) AS amount
  FROM raw_opportunities o JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
g AS (SELECT DISTINCT comp_period_id, currency FROM raw),
s1 AS (SELECT comp_period_id, currency, count(*) AS n, sum(amount) AS t FROM raw GROUP BY 1, 2),
s2 AS (SELECT comp_period_id, currency, count(*) AS n, sum(amount) AS t FROM deals GROUP BY 1, 2),
s3 AS (SELECT comp_period_id, currency, count(*) AS n, sum(credit) AS t FROM credit GROUP BY 1, 2),
st AS (
  SELECT g.comp_period_id, g.currency, 'SFDC_CLOSED_WON_RAW' AS stage, 1 AS o, coalesce(s1.n, 0) AS row_count, s1.t::DECIMAL(38,6) AS total_amount
  FROM g LEFT JOIN s1 ON s1.comp_period_id = g.comp_period_id AND s1.currency IS NOT DISTINCT FROM g.currency
  UNION ALL
  SELECT g.comp_period_id, g.currency, 'CURATED_OPPORTUNITY_FACT', 2, coalesce(s2.n, 0), s2.t::DECIMAL(38,6)
  FROM g LEFT JOIN s2 ON s2.comp_period_id = g.comp_period_id AND s2.currency IS NOT DISTINCT FROM g.currency
  UNION ALL
  SELECT g.comp_period_id, g.currency, 'CREDITED_SPLIT_PROXY', 3, coalesce(s3.n, 0), s3.t::DECIMAL(38,6)
  FROM g LEFT JOIN s3 ON s3.comp_period_id = g.comp_period_id AND s3.currency IS NOT DISTINCT FROM g.currency
)
SELECT comp_period_id, currency, stage, row_count::BIGINT AS row_count, total_amount::DECIMAL(38,6) AS total_amount,
       (total_amount - lag(total_amount) OVER (PARTITION BY comp_period_id, currency ORDER BY o))::DECIMAL(38,6) AS variance_to_prev
FROM st
