-- The sales as if every order had been loaded in its latest state.
-- uses: current_order_lines as crm_sales_details, silver_sales
SELECT * FROM silver_sales
