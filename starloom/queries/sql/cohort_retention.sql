-- Active customers and sales per first month and months since.
-- uses: described_sales
WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
    FROM described_sales
    WHERE order_month IS NOT NULL AND customer_key IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_key) AS active_customers,
    active_customers / cohort_size AS retention, sum(sales_amount)::BIGINT AS total_sales
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
