-- Each month's lines and revenue in the raw feed, after repair and in the fact.
-- uses: parse_int_dates, described_sales
WITH repaired AS (
    SELECT *, abs(sls_price::BIGINT) * sls_quantity AS expected,
        if(sls_sales IS NULL OR sls_quantity < 1 OR expected <> sls_sales, expected, sls_sales)
            AS amount,
        if(sls_price >= 1, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS price
    FROM parse_int_dates
), source AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS source_lines,
        coalesce(sum(sls_sales), 0)::BIGINT AS raw_sales,
        count(*) FILTER (amount IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price)
            AS repaired_lines,
        coalesce(sum(amount), 0)::BIGINT AS cleansed_sales
    FROM repaired
    GROUP BY ALL
)
SELECT source.*, count(*) AS fact_rows, coalesce(sum(sales_amount), 0)::BIGINT AS fact_amount,
    count(*) FILTER (customer_key IS NULL OR product_key IS NULL) AS orphan_rows
FROM source
JOIN described_sales ON described_sales.order_month IS NOT DISTINCT FROM source.order_month
GROUP BY ALL
