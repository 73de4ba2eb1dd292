-- The rows of the product dimension.
-- uses: dim_products
SELECT count(*) AS total_products FROM dim_products
