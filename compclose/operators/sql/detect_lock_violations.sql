-- Won deals that reached a locked period after its lock.
WITH w AS (
  SELECT o.oppty_id, o.amount, o.ingest_ts, p.comp_period_id, p.lock_ts
  FROM raw_opportunities o JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won AND p.lock_ts IS NOT NULL
)
SELECT l.comp_period_id, l.oppty_id, l.ingest_ts, round(l.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount,
       CASE WHEN EXISTS (SELECT 1 FROM w e WHERE e.oppty_id = l.oppty_id AND e.comp_period_id = l.comp_period_id
                         AND e.ingest_ts <= e.lock_ts) THEN 'changed' ELSE 'added' END AS violation
FROM w l WHERE l.ingest_ts > l.lock_ts
