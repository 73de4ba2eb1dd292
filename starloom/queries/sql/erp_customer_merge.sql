-- Both ERP tables as if every id had been loaded in its latest state.
-- uses: current_demographics as erp_cust_az12, silver_demographics
-- uses: current_locations as erp_loc_a101, silver_locations
SELECT 'erp_cust_az12' AS table_name, * FROM silver_demographics
UNION ALL BY NAME
SELECT 'erp_loc_a101' AS table_name, * FROM silver_locations
