-- Raw lines with a reference that the cleansed layer doesn't know.
-- uses: silver_customers, silver_products
SELECT sls_prd_key, sls_cust_id
FROM crm_sales_details
LEFT JOIN silver_customers ON cst_id = sls_cust_id
LEFT JOIN (SELECT DISTINCT prd_key FROM silver_products) ON prd_key = sls_prd_key
WHERE cst_id IS DISTINCT FROM sls_cust_id OR prd_key IS DISTINCT FROM sls_prd_key
