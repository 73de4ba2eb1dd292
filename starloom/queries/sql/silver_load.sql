-- Raw, stored, incomplete and stamped rows per silver table.
-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
SELECT *, row_count AS stamped_rows
FROM (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS source_rows,
        count(*) AS row_count,
        count(*) - (SELECT count(*) FROM silver_customers WHERE COLUMNS(*) IS NOT NULL)
            AS rows_with_null
    FROM silver_customers
    UNION ALL
    SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), count(*),
        count(*) - (SELECT count(*) FROM silver_products WHERE COLUMNS(*) IS NOT NULL)
    FROM silver_products
    UNION ALL
    SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), count(*),
        count(*) - (SELECT count(*) FROM silver_sales WHERE COLUMNS(*) IS NOT NULL)
    FROM silver_sales
    UNION ALL
    SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), count(*),
        count(*) - (SELECT count(*) FROM silver_demographics WHERE COLUMNS(*) IS NOT NULL)
    FROM silver_demographics
    UNION ALL
    SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), count(*),
        count(*) - (SELECT count(*) FROM silver_locations WHERE COLUMNS(*) IS NOT NULL)
    FROM silver_locations
    UNION ALL
    SELECT 'erp_px_cat_g1v2', count(*), count(*),
        count(*) - (SELECT count(*) FROM erp_px_cat_g1v2 WHERE COLUMNS(*) IS NOT NULL)
    FROM erp_px_cat_g1v2
)
