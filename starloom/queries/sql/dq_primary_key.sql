-- Null and repeated ids per target.
-- uses: silver_customers, silver_products
SELECT *
FROM (
    SELECT target, key_value, count(*) AS row_count
    FROM (
        SELECT 'bronze.cst_id' AS target, cst_id AS key_value FROM crm_cust_info
        UNION ALL SELECT 'silver.cst_id', cst_id FROM silver_customers
        UNION ALL SELECT 'silver.prd_id', prd_id FROM silver_products
    )
    GROUP BY ALL
)
WHERE key_value IS NULL OR row_count >= 2
