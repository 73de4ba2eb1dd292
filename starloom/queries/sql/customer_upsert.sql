-- The customers as if the changes had been part of the full load.
-- uses: all_customer_records as crm_cust_info, silver_customers
SELECT * FROM silver_customers
