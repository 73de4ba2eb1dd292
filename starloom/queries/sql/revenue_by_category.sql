-- Revenue per category.
-- uses: described_sales
SELECT category, sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST
