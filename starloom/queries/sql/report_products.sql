-- Each sold product's figures as of 2026-01-01.
-- uses: fact_sales, dim_products
SELECT product_key, product_name, category, subcategory, cost, latest AS last_sales_date,
    date_diff('month', latest, DATE '2026-01-01')::INTEGER AS recency_in_months,
    if(earned >= 10000, if(earned > 50000, 'High Performer', 'Mid Performer'), 'Low Performer')
        AS products_segment,
    span AS lifespan, orders AS total_orders, buyers AS total_customers,
    earned AS total_sales, units AS total_quantity,
    round(per_unit::DECIMAL(38, 9), 1)::DOUBLE AS avg_selling_price,
    if(orders > 0, earned // nullif(orders, 0), 0) AS avg_order_value,
    earned // if(span > 0, span, 1) AS average_monthly_revenue
FROM (
    SELECT product_key, count(DISTINCT order_number) AS orders,
        count(DISTINCT customer_key) AS buyers,
        sum(sales_amount)::BIGINT AS earned, sum(quantity)::BIGINT AS units,
        favg(sales_amount / nullif(quantity, 0)) AS per_unit,
        max(order_date) AS latest, date_diff('month', min(order_date), latest)::INTEGER AS span
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY product_key
)
LEFT JOIN dim_products USING (product_key)
