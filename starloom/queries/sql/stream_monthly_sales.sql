-- Lines, sales and units per month and category, without customer matches.
-- uses: silver_sales, dim_products
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, category, count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity)::BIGINT AS total_quantity
FROM silver_sales
LEFT JOIN dim_products ON product_number = sls_prd_key
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
