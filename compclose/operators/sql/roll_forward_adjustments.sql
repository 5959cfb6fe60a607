-- Approved adjustments landed in the first period still open when created.
WITH a AS (
  SELECT DISTINCT ON (adjustment_id) * FROM adjustments WHERE approved
),
t AS (
  SELECT a.adjustment_id, a.rep_id, a.amount, a.created_ts, p.comp_period_id AS target, p.period_start AS tstart
  FROM a JOIN comp_periods p ON p.comp_period_id = a.comp_period_id
),
land AS (
  SELECT t.adjustment_id, t.rep_id, t.amount, t.target,
         arg_min(c.comp_period_id, (CASE WHEN c.comp_period_id = t.target THEN 0 ELSE 1 END, c.period_start)) AS landing
  FROM t JOIN comp_periods c
    ON (c.comp_period_id = t.target OR c.period_start > t.tstart)
   AND (c.lock_ts IS NULL OR c.lock_ts > t.created_ts)
  GROUP BY 1, 2, 3, 4
)
SELECT landing AS landing_period_id, rep_id, count(*) AS adjustment_count,
       count(*) FILTER (WHERE landing <> target) AS rolled_forward,
       coalesce(sum(round(amount::DECIMAL(38,10), 2)), 0)::DECIMAL(38,2) AS amount_total
FROM land GROUP BY 1, 2
