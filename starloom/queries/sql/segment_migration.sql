-- Customers per year by their segment at its end and at the end of the year before.
-- uses: described_sales
WITH lines AS (
    SELECT * FROM described_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), standings AS (
    SELECT customer_key, year, sum(sales_amount) AS spent,
        date_diff('month', min(order_date), max(order_date)) AS span
    FROM (
        SELECT *, unnest(generate_series(order_year, (SELECT max(order_year) FROM lines))) AS year
        FROM lines
    )
    GROUP BY ALL
), segments AS (
    SELECT *,
        if(span > 12 AND spent IS NOT NULL, if(spent > 5000, 'VIP', 'Regular'), 'New') AS segment
    FROM standings
)
SELECT this.year::INTEGER AS year, earlier.segment AS from_segment, this.segment AS to_segment,
    count(*) AS total_customers
FROM segments AS this
LEFT JOIN segments AS earlier
    ON earlier.customer_key = this.customer_key AND earlier.year = this.year - 1
GROUP BY ALL
