-- The raw customer records of the full load and of the changes.
SELECT * FROM crm_cust_info
UNION ALL
SELECT * EXCLUDE (delivered_at) FROM crm_cust_delta
