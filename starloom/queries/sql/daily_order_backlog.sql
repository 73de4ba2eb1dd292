-- Every day of the calendar, joined to the lines that are open on it.
-- uses: silver_sales
SELECT backlog_date,
    count(DISTINCT sls_ord_num) AS open_orders,
    count(sls_order_dt) AS open_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS open_amount,
    count(*) FILTER (sls_due_dt < backlog_date) AS overdue_lines,
    coalesce(sum(sls_sales) FILTER (sls_due_dt < backlog_date), 0)::BIGINT AS overdue_amount
FROM (
    SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE
    FROM silver_sales
) AS calendar(backlog_date)
LEFT JOIN silver_sales
    ON sls_order_dt <= backlog_date AND coalesce(sls_ship_dt, 'infinity') > backlog_date
GROUP BY backlog_date
