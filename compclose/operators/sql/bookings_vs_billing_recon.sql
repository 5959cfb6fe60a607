-- Curated bookings against invoiced amounts per account and period.
WITH deals AS (
  SELECT o.oppty_id, o.account_id, o.close_date, o.currency, p.comp_period_id,
         round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount
  FROM raw_opportunities o
  JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
  WHERE o.is_closed_won
),
acct AS (
  SELECT customer_external_id, arg_min(account_id, (-epoch_us(mapped_ts), account_id)) AS account_id
  FROM account_map WHERE account_id IS NOT NULL GROUP BY 1
),
inv AS (
  SELECT p.comp_period_id, a.account_id, sum(round(i.amount::DECIMAL(38,10), 2)) AS invoiced
  FROM raw_invoices i
  JOIN comp_periods p ON i.invoice_date BETWEEN p.period_start AND p.period_end
  LEFT JOIN acct a ON a.customer_external_id = i.customer_external_id
  GROUP BY 1, 2
),
bk AS (SELECT comp_period_id, account_id, sum(amount) AS booked FROM deals GROUP BY 1, 2)
SELECT coalesce(bk.comp_period_id, inv.comp_period_id) AS comp_period_id,
       CASE WHEN bk.comp_period_id IS NOT NULL THEN bk.account_id ELSE inv.account_id END AS account_id,
       coalesce(bk.booked, 0)::DECIMAL(38,2) AS booked,
       coalesce(inv.invoiced, 0)::DECIMAL(38,2) AS invoiced,
       (coalesce(inv.invoiced, 0) - coalesce(bk.booked, 0))::DECIMAL(38,2) AS difference
FROM bk FULL OUTER JOIN inv
  ON bk.comp_period_id = inv.comp_period_id AND bk.account_id IS NOT DISTINCT FROM inv.account_id
