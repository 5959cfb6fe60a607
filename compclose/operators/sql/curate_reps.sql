-- The rep dimension: a projection of the HR extract, one row per HR row.
SELECT rep_id, employee_id, active_flag, hire_date, termination_date FROM raw_employees
