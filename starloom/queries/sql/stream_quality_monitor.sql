-- Lines and findings per delivery day.
SELECT delivered_at::DATE AS delivery_date, count(*) AS line_count,
    count(*) FILTER (
        sls_due_dt NOT BETWEEN 19000101 AND 20500101
        OR sls_ship_dt < sls_order_dt
        OR sls_due_dt < sls_order_dt
    ) AS bad_date_lines,
    count(*) FILTER (
        least(coalesce(sls_sales, 0), coalesce(sls_quantity, 0), coalesce(sls_price, 0)) < 1
        OR sls_quantity::BIGINT * sls_price <> sls_sales
    ) AS inconsistent_lines,
    count(*) - count(DISTINCT line) AS repeated_lines
FROM crm_sales_delta AS line
GROUP BY ALL
