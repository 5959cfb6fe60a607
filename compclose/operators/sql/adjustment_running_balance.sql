-- Running total of approved adjustments per rep across target periods.
WITH a AS (SELECT DISTINCT ON (adjustment_id) * FROM adjustments),
per AS (
  SELECT rep_id, comp_period_id, coalesce(sum(round(amount::DECIMAL(38,10), 2)), 0)::DECIMAL(38,2) AS period_amount
  FROM a WHERE approved AND comp_period_id IS NOT NULL GROUP BY 1, 2
)
SELECT rep_id, comp_period_id, period_amount,
       sum(period_amount) OVER (PARTITION BY rep_id ORDER BY comp_period_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS running_total
FROM per
