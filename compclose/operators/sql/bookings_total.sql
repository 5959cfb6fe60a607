-- Stage one of the spine: raw won rows per period, every copy.
SELECT p.comp_period_id, 'SFDC_CLOSED_WON_RAW' AS stage, count(o.oppty_id) AS row_count,
       sum(round(o.amount::DECIMAL(38,10), 2))::DECIMAL(38,6) AS total_amount
FROM comp_periods p
LEFT JOIN raw_opportunities o
  ON o.is_closed_won AND o.close_date BETWEEN p.period_start AND p.period_end
GROUP BY 1
