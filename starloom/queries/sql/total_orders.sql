-- The fact's distinct order numbers.
-- uses: fact_sales
SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales
