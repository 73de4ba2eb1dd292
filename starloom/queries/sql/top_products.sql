-- The five product names that earn most.
-- uses: described_sales
SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
LIMIT 5
