-- The paths of the current catalogue.
-- uses: dim_products
SELECT category, subcategory, product_name
FROM dim_products
GROUP BY ALL
ORDER BY ALL NULLS FIRST
