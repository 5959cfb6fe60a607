-- Deal ids present more than once in the CRM extract.
SELECT oppty_id, count(*) AS row_count,
       count(DISTINCT (account_id, stage_name, close_date, amount, currency, is_closed_won, ingest_ts)) AS distinct_versions,
       min(amount) AS min_amount, max(amount) AS max_amount,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM raw_opportunities GROUP BY 1 HAVING count(*) > 1
