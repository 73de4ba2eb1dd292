-- The control figures of the five gold relations, with the sum of their surrogate keys.
-- uses: gold_publish
SELECT *, coalesce(CASE relation_name
    WHEN 'dim_customers' THEN (SELECT sum(customer_key) FROM dim_customers)
    WHEN 'dim_products' THEN (SELECT sum(product_key) FROM dim_products)
    WHEN 'report_customers' THEN (SELECT sum(customer_key) FROM report_customers)
    WHEN 'report_products' THEN (SELECT sum(product_key) FROM report_products)
    ELSE (SELECT sum(coalesce(customer_key, 0) + coalesce(product_key, 0)) FROM fact_sales)
END, 0)::BIGINT AS key_sum
FROM gold_publish
