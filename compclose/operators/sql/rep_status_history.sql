-- Effective-dated runs of each rep's HR state.
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         lag(employee_id) OVER w AS pe, lag(active_flag) OVER w AS pa,
         lag(hire_date) OVER w AS ph, lag(termination_date) OVER w AS pt
  FROM raw_employees WHERE rep_id IS NOT NULL
  WINDOW w AS (PARTITION BY rep_id ORDER BY ingest_ts, employee_id NULLS FIRST, active_flag NULLS FIRST,
               hire_date NULLS FIRST, termination_date NULLS FIRST)
),
s AS (
  SELECT rep_id, employee_id, active_flag, hire_date, termination_date, ingest_ts AS valid_from
  FROM r
  WHERE rn = 1 OR employee_id IS DISTINCT FROM pe OR active_flag IS DISTINCT FROM pa
     OR hire_date IS DISTINCT FROM ph OR termination_date IS DISTINCT FROM pt
)
SELECT *, lead(valid_from) OVER (PARTITION BY rep_id ORDER BY valid_from, employee_id NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY rep_id ORDER BY valid_from, employee_id NULLS FIRST) IS NULL AS is_current
FROM s
