-- Customer keys per segment, counting undated spending.
-- uses: fact_sales
SELECT if(span > 12 AND spent IS NOT NULL, if(spent > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment,
    count(customer_key) AS total_customers
FROM (
    SELECT customer_key, sum(sales_amount) AS spent,
        date_diff('month', min(order_date), max(order_date)) AS span
    FROM fact_sales
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY 2 DESC
