-- The truncated mean cost per category.
-- uses: dim_products
SELECT category, sum(cost)::BIGINT // count(*) AS average_cost
FROM dim_products
GROUP BY ALL
ORDER BY 2 DESC
