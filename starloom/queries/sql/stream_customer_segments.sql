-- The final standing of each customer id.
-- uses: silver_sales
SELECT *,
    if(lifespan > 12 AND total_sales IS NOT NULL, if(total_sales > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment
FROM (
    SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date,
        max(sls_order_dt) AS last_order_date,
        date_diff('month', first_order_date, last_order_date)::INTEGER AS lifespan,
        sum(sls_sales)::BIGINT AS total_sales
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY sls_cust_id
)
