-- Trade per calendar year.
-- uses: described_sales
SELECT order_year AS year, sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers, sum(quantity)::BIGINT AS total_quantity
FROM described_sales
WHERE order_year IS NOT NULL
GROUP BY ALL
ORDER BY 1
