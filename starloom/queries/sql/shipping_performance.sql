-- Shipped and late lines with percentiles of days to ship.
-- uses: described_sales
SELECT order_month, country, count(*) AS line_count,
    count(*) FILTER (taken >= 0) AS shipped_lines,
    count(*) FILTER (taken >= 0 AND shipping_date > due_date) AS late_lines,
    quantile_disc(taken, 0.5) FILTER (taken >= 0) AS median_days,
    quantile_disc(taken, 0.95) FILTER (taken >= 0) AS p95_days
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS taken FROM described_sales)
WHERE order_date IS NOT NULL
GROUP BY ALL
