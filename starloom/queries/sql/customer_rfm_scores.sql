-- Each buyer's fifth by the number of buyers strictly below.
-- uses: report_customers
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_key, last_order_date, total_orders, coalesce(total_sales, 0) AS total_sales
    FROM report_customers
    WHERE customer_key IS NOT NULL
)
