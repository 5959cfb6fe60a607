-- Deal fact after streaming every CRM batch: newest version, kept when won with a period.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY oppty_id ORDER BY ingest_ts DESC, amount DESC NULLS LAST,
                                 stage_name, account_id NULLS FIRST, close_date NULLS FIRST,
                                 currency NULLS FIRST, is_closed_won NULLS FIRST) AS rn
    FROM raw_opportunities) WHERE rn = 1
)
SELECT v.oppty_id, v.account_id, v.close_date, round(v.amount::DECIMAL(38,10), 2)::DECIMAL(18,2) AS amount,
       v.currency, p.comp_period_id, v.ingest_ts
FROM v JOIN comp_periods p ON v.close_date BETWEEN p.period_start AND p.period_end
WHERE v.is_closed_won
