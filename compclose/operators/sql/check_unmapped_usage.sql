-- Usage rows whose customer id has no account mapping.
SELECT u.* FROM raw_usage u
WHERE NOT EXISTS (SELECT 1 FROM account_map m WHERE m.customer_external_id = u.customer_external_id)
