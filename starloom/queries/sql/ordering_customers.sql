-- The customer rows that the fact refers to.
-- uses: fact_sales
SELECT count(*) AS ordering_customers
FROM dim_customers
SEMI JOIN fact_sales USING (customer_key)
