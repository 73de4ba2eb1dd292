-- Margin per month and line, from the best of the versions valid on each order date.
-- uses: silver_sales, silver_products
WITH costed AS (
    SELECT DISTINCT ON (line_id) *
    FROM (SELECT *, row_number() OVER () AS line_id FROM silver_sales)
    LEFT JOIN silver_products
        ON prd_key = sls_prd_key
        AND prd_start_dt <= sls_order_dt
        AND coalesce(prd_end_dt, DATE '9999-12-31') >= sls_order_dt
    WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
    ORDER BY line_id, prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, prd_line DESC
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, prd_line AS product_line,
    count(*) AS line_count, sum(sls_sales)::BIGINT AS revenue,
    sum(sls_quantity * prd_cost)::BIGINT AS total_cost,
    sum(sls_sales - sls_quantity * prd_cost)::BIGINT AS margin
FROM costed
GROUP BY ALL
