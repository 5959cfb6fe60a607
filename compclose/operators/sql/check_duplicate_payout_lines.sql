-- Payroll lines repeated for a period and employee.
SELECT comp_period_id, employee_id, count(*) AS line_count,
       count(DISTINCT (earned_paid, adjustment_paid, currency, paid_ts)) AS distinct_lines,
       sum(round(earned_paid::DECIMAL(38,10), 2))::DECIMAL(38,2) AS earned_total
FROM payouts GROUP BY 1, 2 HAVING count(*) > 1
