-- Invoiced against metered usage per customer and period.
WITH inv AS (
  SELECT p.comp_period_id, i.customer_external_id, sum(round(i.amount::DECIMAL(38,10), 2)) AS invoiced
  FROM raw_invoices i JOIN comp_periods p ON i.invoice_date BETWEEN p.period_start AND p.period_end
  GROUP BY 1, 2
),
use AS (
  SELECT p.comp_period_id, u.customer_external_id, sum(round(u.usage_amount::DECIMAL(38,10), 4)) AS usage
  FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
  GROUP BY 1, 2
)
SELECT coalesce(inv.comp_period_id, use.comp_period_id) AS comp_period_id,
       CASE WHEN inv.comp_period_id IS NOT NULL THEN inv.customer_external_id ELSE use.customer_external_id END AS customer_external_id,
       coalesce(inv.invoiced, 0)::DECIMAL(38,2) AS invoiced,
       coalesce(use.usage, 0)::DECIMAL(38,4) AS usage,
       (coalesce(inv.invoiced, 0) - coalesce(use.usage, 0))::DECIMAL(38,4) AS difference
FROM inv FULL OUTER JOIN use
  ON inv.comp_period_id = use.comp_period_id
 AND inv.customer_external_id IS NOT DISTINCT FROM use.customer_external_id
