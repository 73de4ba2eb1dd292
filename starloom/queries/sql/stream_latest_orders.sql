-- Each order's latest message.
WITH lines AS (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY sls_ord_num) AS is_latest,
        abs(sls_price::BIGINT) * sls_quantity AS expected,
        if(sls_sales IS NULL OR sls_quantity < 1 OR expected <> sls_sales, expected, sls_sales)
            AS amount,
        try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d') IS NOT NULL
            AND sls_ship_dt BETWEEN 10000000 AND 99999999 AS shipped
    FROM crm_sales_delta
    WHERE sls_ord_num IS NOT NULL
)
SELECT sls_ord_num AS order_number, count(DISTINCT delivered_at) AS message_count,
    max(delivered_at) AS last_delivered_at, count(*) FILTER (is_latest) AS line_count,
    count(*) FILTER (is_latest AND NOT shipped) AS unshipped_lines,
    sum(amount) FILTER (is_latest)::BIGINT AS order_value
FROM lines
GROUP BY ALL
