-- Values that start or end with a space, per target.
-- uses: silver_customers, silver_products
SELECT *
FROM (
    SELECT 'bronze.cst_firstname' AS target, 'cst_firstname' AS column_name, cst_firstname AS value
    FROM crm_cust_info
    UNION ALL SELECT 'silver.cst_firstname', 'cst_firstname', cst_firstname FROM silver_customers
    UNION ALL SELECT 'silver.prd_nm', 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT 'bronze.sls_ord_num', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL
    SELECT 'bronze.categories', ['cat', 'subcat', 'maintenance'][place],
        [cat, subcat, maintenance][place]
    FROM (
        SELECT *,
            if(regexp_matches(cat, '^ | $'), 1, if(regexp_matches(subcat, '^ | $'), 2, 3)) AS place
        FROM erp_px_cat_g1v2
    )
)
WHERE regexp_matches(value, '^ | $')
