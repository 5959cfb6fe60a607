-- Won deals stamped with the period holding their close date; amount in cents.
SELECT o.oppty_id, o.account_id, o.close_date,
       round(o.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount,
       o.currency, p.comp_period_id
FROM raw_opportunities o
JOIN comp_periods p ON o.close_date BETWEEN p.period_start AND p.period_end
WHERE o.is_closed_won
