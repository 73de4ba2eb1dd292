-- Every fact row with the attributes of both dimensions.
-- uses: fact_sales
SELECT *, year(order_date)::INTEGER AS order_year, date_trunc('month', order_date)::DATE AS order_month
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
