-- Every extracted row of every deal: its version, curated period, splits and credit.
WITH days AS (
  SELECT comp_period_id, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS d
  FROM comp_periods WHERE period_start <= period_end
),
rows AS (
  SELECT o.oppty_id, o.ingest_ts, o.stage_name, o.is_closed_won, o.close_date,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount, days.comp_period_id AS period
  FROM raw_opportunities o LEFT JOIN days ON days.d = o.close_date
),
sp AS (
  SELECT oppty_id, count(*) AS n, sum(round(split_pct::DECIMAL(38,10), 4)::DECIMAL(9,4)) AS pct
  FROM raw_splits GROUP BY 1
),
v AS (
  SELECT r.*, dense_rank() OVER (PARTITION BY r.oppty_id ORDER BY r.ingest_ts DESC) AS version,
         CASE WHEN coalesce(r.is_closed_won, false) THEN r.period END AS cp,
         coalesce(sp.n, 0) AS split_rows, sp.pct::DECIMAL(19,4) AS split_pct_total
  FROM rows r LEFT JOIN sp USING (oppty_id)
)
SELECT oppty_id, ingest_ts, version::INTEGER AS version, version = 1 AS is_latest, stage_name,
       is_closed_won, close_date, amount, cp AS comp_period_id, cp IS NOT NULL AS curated,
       split_rows::BIGINT AS split_rows, split_pct_total,
       CASE WHEN cp IS NOT NULL THEN
         (amount::DECIMAL(20,2) * split_pct_total * 0.01::DECIMAL(3,2))::DECIMAL(38,6) END AS standalone_credit
FROM v
