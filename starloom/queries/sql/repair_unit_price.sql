-- Raw order lines with a repaired price.
SELECT * REPLACE (
    if(sls_price >= 1, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
)
FROM crm_sales_details
