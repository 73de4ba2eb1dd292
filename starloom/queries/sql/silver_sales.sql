-- Every order line, with amount and price both repaired from the raw values.
-- uses: parse_int_dates
SELECT * EXCLUDE (expected) REPLACE (
    if(sls_sales IS NULL OR sls_quantity <= 0 OR expected <> sls_sales, expected, sls_sales)
        AS sls_sales,
    sls_quantity::BIGINT AS sls_quantity,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
)
FROM (SELECT *, abs(sls_price::BIGINT) * sls_quantity AS expected FROM parse_int_dates)
