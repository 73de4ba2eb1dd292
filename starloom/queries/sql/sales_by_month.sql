-- Trade per calendar month.
-- uses: described_sales
SELECT order_month AS order_date, order_year AS year, month(order_month)::INTEGER AS month,
    sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM described_sales
WHERE order_month IS NOT NULL
GROUP BY ALL
ORDER BY 1
