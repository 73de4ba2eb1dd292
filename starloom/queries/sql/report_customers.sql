-- Each buying customer's figures as of 2026-01-01.
-- uses: fact_sales, dim_customers
SELECT customer_key, customer_number,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    (2026 - year(birthdate))::INTEGER AS age,
    CASE
        WHEN age IS NULL OR age >= 50 THEN 'Above 50'
        WHEN age >= 40 THEN '40 -49' WHEN age >= 30 THEN '30 -39' WHEN age >= 20 THEN '20 -29'
        ELSE 'Under 20'
    END AS age_group,
    orders AS total_orders, spent AS total_sales, units AS total_quantity,
    products AS total_products, latest AS last_order_date,
    date_diff('month', latest, DATE '2026-01-01')::INTEGER AS recency,
    span AS lifespan,
    CASE WHEN span <= 12 OR spent IS NULL THEN 'New' WHEN spent > 5000 THEN 'VIP' ELSE 'Regular' END
        AS customer_segment,
    if(orders > 0, spent // nullif(orders, 0), 0) AS avg_order_value,
    spent // if(span > 0, span, 1) AS average_monthly_spend
FROM (
    SELECT customer_key, count(DISTINCT order_number) AS orders,
        count(DISTINCT product_key) AS products,
        sum(sales_amount)::BIGINT AS spent, sum(quantity)::BIGINT AS units,
        max(order_date) AS latest, date_diff('month', min(order_date), latest)::INTEGER AS span
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_key
)
LEFT JOIN dim_customers USING (customer_key)
