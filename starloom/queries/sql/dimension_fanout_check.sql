-- Repeated natural keys and the sales that refer to them.
-- uses: silver_sales, dim_customers, dim_products
WITH members AS (
    SELECT 'dim_customers' AS dimension, customer_id::VARCHAR AS natural_key FROM dim_customers
    UNION ALL SELECT 'dim_products', product_number FROM dim_products
), mentions AS (
    SELECT 'dim_customers' AS dimension, sls_cust_id::VARCHAR AS natural_key, sls_sales
    FROM silver_sales
    UNION ALL SELECT 'dim_products', sls_prd_key, sls_sales FROM silver_sales
)
SELECT dimension, natural_key, dimension_rows, count(mentions.natural_key) AS sales_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    sales_amount * (dimension_rows - 1) AS excess_amount
FROM (SELECT *, count(*) AS dimension_rows FROM members GROUP BY ALL)
LEFT JOIN mentions USING (dimension, natural_key)
WHERE natural_key IS NOT NULL AND dimension_rows > 1
GROUP BY dimension, natural_key, dimension_rows
