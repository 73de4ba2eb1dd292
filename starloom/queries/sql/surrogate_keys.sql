-- Cleansed customers numbered by id.
-- uses: silver_customers
SELECT *, rank() OVER (ORDER BY cst_id) AS customer_key
FROM silver_customers
