-- The fact's revenue.
-- uses: fact_sales
SELECT sum(sales_amount)::BIGINT AS total_sales FROM fact_sales
