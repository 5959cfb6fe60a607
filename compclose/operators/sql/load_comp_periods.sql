-- The period dimension with its lock state.
SELECT comp_period_id, period_start, period_end, lock_ts, lock_ts IS NOT NULL AS is_locked
FROM comp_periods
