-- The control figures of the five gold relations.
-- uses: report_customers, report_products
SELECT 'dim_customers' AS relation_name, count(*) AS row_count, 0::BIGINT AS unmatched_rows,
    NULL::BIGINT AS total_sales
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), 0, NULL FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(*) FILTER (customer_key IS NULL OR product_key IS NULL),
    sum(sales_amount)::BIGINT
FROM fact_sales
UNION ALL
SELECT 'report_customers', count(*), count(*) - count(customer_key), sum(total_sales)::BIGINT
FROM report_customers
UNION ALL
SELECT 'report_products', count(*), count(*) - count(product_key), sum(total_sales)::BIGINT
FROM report_products
