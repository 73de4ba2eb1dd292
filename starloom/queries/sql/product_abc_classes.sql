-- Earning products by rank, with cumulative share and class.
-- uses: report_products
SELECT product_key, total_sales, sales_rank, reached::BIGINT AS cumulative_sales,
    reached / overall AS cumulative_share,
    CASE
        WHEN 100 * (reached - total_sales) < 80 * overall THEN 'A'
        WHEN 100 * (reached - total_sales) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(total_sales) OVER ranking AS reached,
        sum(total_sales) OVER () AS overall
    FROM report_products
    WHERE product_key IS NOT NULL AND total_sales > 0
    WINDOW ranking AS (ORDER BY total_sales DESC, product_key)
)
