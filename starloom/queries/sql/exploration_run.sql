-- The rows of each exploration result.
-- uses: table_inventory, column_profile, distinct_countries, product_hierarchy
-- uses: order_date_range, customer_age_range, ordering_customers, kpi_summary
-- uses: customers_by_country, customers_by_gender, products_by_category, avg_cost_by_category
-- uses: revenue_by_category, revenue_by_customer, items_by_country, top_products
-- uses: ranked_products, bottom_products, top_customers, fewest_order_customers
SELECT 'table_inventory' AS result_name, count(*) AS row_count FROM table_inventory
UNION ALL SELECT 'column_profile', count(*) FROM column_profile
UNION ALL SELECT 'distinct_countries', count(*) FROM distinct_countries
UNION ALL SELECT 'product_hierarchy', count(*) FROM product_hierarchy
UNION ALL SELECT 'order_date_range', count(*) FROM order_date_range
UNION ALL SELECT 'customer_age_range', count(*) FROM customer_age_range
UNION ALL SELECT 'ordering_customers', count(*) FROM ordering_customers
UNION ALL SELECT 'kpi_summary', count(*) FROM kpi_summary
UNION ALL SELECT 'customers_by_country', count(*) FROM customers_by_country
UNION ALL SELECT 'customers_by_gender', count(*) FROM customers_by_gender
UNION ALL SELECT 'products_by_category', count(*) FROM products_by_category
UNION ALL SELECT 'avg_cost_by_category', count(*) FROM avg_cost_by_category
UNION ALL SELECT 'revenue_by_category', count(*) FROM revenue_by_category
UNION ALL SELECT 'revenue_by_customer', count(*) FROM revenue_by_customer
UNION ALL SELECT 'items_by_country', count(*) FROM items_by_country
UNION ALL SELECT 'top_products', count(*) FROM top_products
UNION ALL SELECT 'ranked_products', count(*) FROM ranked_products
UNION ALL SELECT 'bottom_products', count(*) FROM bottom_products
UNION ALL SELECT 'top_customers', count(*) FROM top_customers
UNION ALL SELECT 'fewest_order_customers', count(*) FROM fewest_order_customers
