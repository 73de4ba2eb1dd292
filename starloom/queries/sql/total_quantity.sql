-- The fact's units.
-- uses: fact_sales
SELECT sum(quantity)::BIGINT AS total_quantity FROM fact_sales
