-- Each month against the months of its year so far.
-- uses: described_sales
WITH months AS (
    SELECT order_year, order_month, sum(sales_amount)::BIGINT AS sales,
        sum(price)::BIGINT // nullif(count(price), 0) AS mean_price
    FROM described_sales
    GROUP BY ALL
)
SELECT this.order_month AS order_date, this.sales AS total_sales, this.mean_price AS avg_price,
    sum(so_far.sales)::BIGINT AS running_total_sales,
    sum(so_far.mean_price)::BIGINT // nullif(count(so_far.mean_price), 0) AS moving_average_price
FROM months AS this
JOIN months AS so_far
    ON so_far.order_year = this.order_year AND so_far.order_month <= this.order_month
GROUP BY ALL
