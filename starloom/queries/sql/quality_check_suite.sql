-- The rows and verdict of each check and target.
-- uses: dq_primary_key, dq_untrimmed_text, dq_value_domains, dq_invalid_cost
-- uses: dq_inverted_validity, dq_orphan_sales, dq_invalid_sales_dates, dq_sales_consistency
-- uses: dq_unmatched_erp_customers, dq_birthdate_range, dq_country_preview
SELECT *,
    CASE
        WHEN check_name IN ('dq_value_domains', 'dq_country_preview') THEN 'review'
        WHEN row_count = 0 THEN 'pass'
        ELSE 'fail'
    END AS status
FROM (
    SELECT 'dq_primary_key', name, (SELECT count(*) FROM dq_primary_key WHERE target = name)
    FROM unnest(['bronze.cst_id', 'silver.cst_id', 'silver.prd_id']) AS targets(name)
    UNION ALL
    SELECT 'dq_untrimmed_text', name, (SELECT count(*) FROM dq_untrimmed_text WHERE target = name)
    FROM unnest([
        'bronze.cst_firstname', 'silver.cst_firstname', 'silver.prd_nm', 'bronze.sls_ord_num',
        'bronze.categories'
    ]) AS targets(name)
    UNION ALL
    SELECT 'dq_value_domains', name, (SELECT count(*) FROM dq_value_domains WHERE target = name)
    FROM unnest([
        'bronze.cst_gndr', 'bronze.cst_marital_status', 'silver.cst_gndr',
        'silver.cst_marital_status', 'silver.prd_line', 'bronze.gen', 'bronze.maintenance'
    ]) AS targets(name)
    UNION ALL SELECT 'dq_invalid_cost', 'all', count(*) FROM dq_invalid_cost
    UNION ALL SELECT 'dq_inverted_validity', 'all', count(*) FROM dq_inverted_validity
    UNION ALL SELECT 'dq_orphan_sales', 'all', count(*) FROM dq_orphan_sales
    UNION ALL SELECT 'dq_invalid_sales_dates', 'all', count(*) FROM dq_invalid_sales_dates
    UNION ALL SELECT 'dq_sales_consistency', 'all', count(*) FROM dq_sales_consistency
    UNION ALL SELECT 'dq_unmatched_erp_customers', 'all', count(*) FROM dq_unmatched_erp_customers
    UNION ALL SELECT 'dq_birthdate_range', 'all', count(*) FROM dq_birthdate_range
    UNION ALL SELECT 'dq_country_preview', 'all', count(*) FROM dq_country_preview
) AS counted(check_name, target, row_count)
