-- The fact with a few attributes, where text keys match regardless of case and trailing spaces.
-- uses: silver_customers, silver_demographics, silver_locations
-- uses: silver_products, silver_categories, silver_sales
WITH customers AS (
    SELECT cst_id, cntry AS country, bdate AS birthdate,
        row_number() OVER (
            ORDER BY cst_id, cntry NULLS FIRST,
                if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr), bdate NULLS FIRST
        ) AS customer_key
    FROM silver_customers
    LEFT JOIN silver_demographics births ON lower(rtrim(births.cid, ' ')) = lower(rtrim(cst_key, ' '))
    LEFT JOIN silver_locations places ON lower(rtrim(places.cid, ' ')) = lower(rtrim(cst_key, ' '))
), products AS (
    SELECT prd_key AS product_number, cat AS category,
        row_number() OVER (
            ORDER BY prd_start_dt NULLS FIRST, prd_key NULLS FIRST, prd_id NULLS FIRST,
                prd_nm NULLS FIRST, cat_id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST,
                maintenance NULLS FIRST, prd_cost, prd_line
        ) AS product_key
    FROM (SELECT * FROM silver_products WHERE prd_end_dt IS NULL)
    LEFT JOIN silver_categories ON lower(rtrim(id, ' ')) = lower(rtrim(cat_id, ' '))
)
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
    sls_quantity AS quantity, sls_price AS price, product_number, category, country, birthdate
FROM silver_sales
LEFT JOIN products ON lower(rtrim(sls_prd_key, ' ')) = lower(rtrim(product_number, ' '))
LEFT JOIN customers ON sls_cust_id = cst_id
