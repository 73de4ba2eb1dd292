-- Sales for every subset of year, country and category.
-- uses: described_sales
SELECT grouping(order_year, country, category)::INTEGER AS grouping_level,
    order_year, country, category, count(*) AS line_count,
    sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT order_number) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM described_sales
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
