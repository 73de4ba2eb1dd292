-- The rows of the customer dimension.
-- uses: dim_customers
SELECT count(*) AS total_customers FROM dim_customers
