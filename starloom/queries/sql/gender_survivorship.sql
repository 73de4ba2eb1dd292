-- Both sources' gender and the prevailing one, per dimension row.
-- uses: silver_customers, silver_demographics, silver_locations
SELECT cst_id AS customer_id, cst_gndr AS crm_gender, gen AS erp_gender,
    if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS gender
FROM silver_customers
LEFT JOIN silver_demographics ON silver_demographics.cid = cst_key
LEFT JOIN silver_locations ON silver_locations.cid = cst_key
