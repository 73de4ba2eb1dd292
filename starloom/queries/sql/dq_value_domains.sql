-- The distinct values of each coded column.
-- uses: silver_customers, silver_products
SELECT 'bronze.cst_gndr' AS target, cst_gndr AS value FROM crm_cust_info
UNION SELECT 'bronze.cst_marital_status', cst_marital_status FROM crm_cust_info
UNION SELECT 'silver.cst_gndr', cst_gndr FROM silver_customers
UNION SELECT 'silver.cst_marital_status', cst_marital_status FROM silver_customers
UNION SELECT 'silver.prd_line', prd_line FROM silver_products
UNION SELECT 'bronze.gen', gen FROM erp_cust_az12
UNION SELECT 'bronze.maintenance', maintenance FROM erp_px_cat_g1v2
