-- Revenue per customer key.
-- uses: described_sales
SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST
