-- Each product name's year against all its years.
-- uses: described_sales
WITH years AS (
    SELECT order_year, product_name, sum(sales_amount)::BIGINT AS current_sales
    FROM described_sales
    WHERE order_year IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*,
        sum(other.current_sales)::BIGINT // nullif(count(other.current_sales), 0) AS average_sales,
        last(other.current_sales ORDER BY other.order_year)
            FILTER (other.order_year < this.order_year) AS py_sales
    FROM years AS this
    JOIN years AS other ON other.product_name IS NOT DISTINCT FROM this.product_name
    GROUP BY ALL
)
SELECT order_year, product_name, current_sales, average_sales,
    current_sales - average_sales AS avg_diff,
    CASE sign(avg_diff) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END
        AS avg_change,
    py_sales,
    current_sales - py_sales AS diff_py,
    CASE sign(py_sales) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No change' END
        AS py_change
FROM compared
