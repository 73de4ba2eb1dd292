-- Every day of the calendar against the lines of its trailing 30 days.
-- uses: silver_sales
WITH calendar AS (
    SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE
        AS sales_date
    FROM silver_sales
), reach AS (
    SELECT *, sls_order_dt + unnest(range(30))::INTEGER AS sales_date FROM silver_sales
)
SELECT sales_date,
    coalesce(sum(sls_sales) FILTER (sls_order_dt = sales_date), 0)::BIGINT AS daily_sales,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_30d,
    count(DISTINCT sls_cust_id) AS customers_30d
FROM calendar
LEFT JOIN reach USING (sales_date)
GROUP BY ALL
