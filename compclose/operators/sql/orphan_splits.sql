-- Split rows whose deal id is not in the CRM extract.
SELECT s.* FROM raw_splits s
WHERE NOT EXISTS (SELECT 1 FROM raw_opportunities o WHERE o.oppty_id = s.oppty_id)
