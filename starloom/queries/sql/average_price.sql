-- The fact's truncated mean price.
-- uses: fact_sales
SELECT sum(price)::BIGINT // nullif(count(price), 0) AS average_price FROM fact_sales
