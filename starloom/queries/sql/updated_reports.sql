-- Both reports after all changes, with lasting customer keys. Product keys depend on the batching.
-- uses: stable_customer_keys, all_customer_records as crm_cust_info
-- uses: all_product_versions as crm_prd_info, current_order_lines as crm_sales_details
-- uses: current_demographics as erp_cust_az12, current_locations as erp_loc_a101
-- uses: report_customers, report_products, lasting_customers as dim_customers
SELECT relation_name, customer_key, customer_number, customer_name, country, age, customer_segment,
    last_order_date, total_products, product_number, product_name, category, subcategory, cost,
    products_segment, last_sales_date, total_customers, lifespan, total_orders, total_sales,
    total_quantity, avg_order_value
FROM (
    SELECT 'report_customers' AS relation_name, report_customers.*, country
    FROM report_customers LEFT JOIN dim_customers USING (customer_key)
    UNION ALL BY NAME
    SELECT 'report_products' AS relation_name, report_products.*, product_number
    FROM report_products LEFT JOIN dim_products USING (product_key)
)
