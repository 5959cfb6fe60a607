-- CRM rows whose stage text and won flag disagree.
SELECT oppty_id, stage_name, is_closed_won, ingest_ts,
       CASE WHEN lower(trim(stage_name)) = 'closed won' AND is_closed_won IS NOT TRUE THEN 'flag_not_won'
            ELSE 'stage_not_won' END AS mismatch
FROM raw_opportunities
WHERE (lower(trim(stage_name)) = 'closed won' AND is_closed_won IS NOT TRUE)
   OR (is_closed_won IS TRUE AND lower(trim(stage_name)) IS DISTINCT FROM 'closed won')
