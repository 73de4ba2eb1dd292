-- Product rows per category.
-- uses: dim_products
SELECT category, count(*) AS total_products FROM dim_products GROUP BY ALL ORDER BY 2 DESC
