-- One row per order line and combination of dimension matches.
-- uses: silver_sales, dim_customers, dim_products
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price
FROM silver_sales AS line(
    order_number, product_number, customer_id, order_date, shipping_date, due_date,
    sales_amount, quantity, price
)
LEFT JOIN dim_products USING (product_number)
LEFT JOIN dim_customers USING (customer_id)
