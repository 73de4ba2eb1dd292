-- The rows and control total of each analysis.
-- uses: sales_by_year, sales_by_month, running_sales, product_yoy_performance, category_share
-- uses: product_cost_segments, customer_segments
SELECT result_name, row_count, total::BIGINT AS control_total
FROM (
    SELECT 'sales_by_year', count(*), sum(total_sales) FROM sales_by_year
    UNION ALL
    SELECT 'sales_by_month', count(*), sum(total_sales) FROM sales_by_month
    UNION ALL
    SELECT 'running_sales', count(*), sum(total_sales) FROM running_sales
    UNION ALL
    SELECT 'product_yoy_performance', count(*), sum(current_sales) FROM product_yoy_performance
    UNION ALL
    SELECT 'category_share', count(*), sum(total_sales) FROM category_share
    UNION ALL
    SELECT 'product_cost_segments', count(*), sum(total_products) FROM product_cost_segments
    UNION ALL
    SELECT 'customer_segments', count(*), sum(total_customers) FROM customer_segments
) AS results(result_name, row_count, total)
