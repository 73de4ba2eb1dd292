-- The raw product versions of the full load and of the changes.
SELECT * FROM crm_prd_info
UNION ALL
SELECT * EXCLUDE (delivered_at) FROM crm_prd_delta
