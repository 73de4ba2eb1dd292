-- The figures of gold as if all changes had been part of the full load.
-- uses: all_customer_records as crm_cust_info, all_product_versions as crm_prd_info
-- uses: current_order_lines as crm_sales_details, current_demographics as erp_cust_az12
-- uses: current_locations as erp_loc_a101, gold_figures
SELECT * FROM gold_figures
