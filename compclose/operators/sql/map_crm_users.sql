-- CRM reps and HR reps matched by rep id.
WITH crm AS (SELECT rep_id, count(*) AS n FROM raw_splits WHERE rep_id IS NOT NULL GROUP BY 1),
hr AS (SELECT rep_id, count(DISTINCT employee_id) AS e FROM raw_employees WHERE rep_id IS NOT NULL GROUP BY 1)
SELECT coalesce(crm.rep_id, hr.rep_id) AS rep_id,
       CASE WHEN crm.rep_id IS NOT NULL AND hr.rep_id IS NOT NULL THEN 'matched'
            WHEN crm.rep_id IS NOT NULL THEN 'crm_only' ELSE 'hr_only' END AS status,
       coalesce(hr.e, 0)::BIGINT AS employee_ids, coalesce(crm.n, 0)::BIGINT AS split_rows
FROM crm FULL OUTER JOIN hr ON crm.rep_id = hr.rep_id
