-- The three customer keys with the fewest orders.
-- uses: described_sales
SELECT customer_key, first_name, last_name, count(DISTINCT order_number) AS total_orders
FROM described_sales
GROUP BY ALL
ORDER BY 4, 1 NULLS FIRST
LIMIT 3
