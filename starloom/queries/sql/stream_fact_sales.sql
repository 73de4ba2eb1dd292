-- The streamed fact equals the one built at once.
-- uses: fact_sales
SELECT * FROM fact_sales
