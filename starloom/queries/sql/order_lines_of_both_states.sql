-- The raw order lines as loaded, and again as they stand after the changes.
-- uses: current_order_lines
SELECT *, false AS is_merged FROM crm_sales_details
UNION ALL
SELECT *, true FROM current_order_lines
