-- Raw order lines with a repaired amount.
SELECT * EXCLUDE (expected) REPLACE (
    if(sls_sales IS NULL OR sls_quantity < 1 OR expected <> sls_sales, expected, sls_sales)
        AS sls_sales
)
FROM (SELECT *, abs(sls_price::BIGINT) * sls_quantity AS expected FROM crm_sales_details)
