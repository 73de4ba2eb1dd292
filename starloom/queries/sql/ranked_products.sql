-- The five product names that earn least, numbered.
-- uses: bottom_products
SELECT *, rank() OVER (ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST) AS rank_products
FROM bottom_products
