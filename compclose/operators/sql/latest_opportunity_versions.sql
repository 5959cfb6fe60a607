-- The newest version of each deal id, with its raw row count.
SELECT oppty_id, account_id, stage_name, close_date, amount, currency, is_closed_won, ingest_ts, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY oppty_id) AS versions,
         row_number() OVER (PARTITION BY oppty_id
           ORDER BY ingest_ts DESC, amount DESC NULLS LAST, stage_name ASC,
                    account_id NULLS FIRST, close_date NULLS FIRST,
                    currency NULLS FIRST, is_closed_won NULLS FIRST) AS rn
  FROM raw_opportunities
) WHERE rn = 1
