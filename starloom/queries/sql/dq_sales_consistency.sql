-- The distinct inconsistent triples with their repairs.
SELECT amount AS old_sales,
    if(amount IS NULL OR units < 1 OR abs(price) * units <> amount, abs(price) * units, amount)
        AS sls_sales,
    units AS sls_quantity,
    price AS old_price,
    if(price >= 1, price, amount // nullif(units, 0)) AS sls_price
FROM (
    SELECT DISTINCT sls_sales::BIGINT, sls_quantity::BIGINT, sls_price::BIGINT
    FROM crm_sales_details
) AS triple(amount, units, price)
WHERE least(coalesce(amount, 0), coalesce(units, 0), coalesce(price, 0)) < 1
    OR units * price <> amount
