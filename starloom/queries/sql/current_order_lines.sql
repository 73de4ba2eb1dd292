-- The raw lines of each order's latest state, and all lines without an order number.
SELECT * FROM crm_sales_details ANTI JOIN crm_sales_delta USING (sls_ord_num)
UNION ALL
SELECT * EXCLUDE (delivered_at)
FROM crm_sales_delta
QUALIFY sls_ord_num IS NULL OR delivered_at = max(delivered_at) OVER (PARTITION BY sls_ord_num)
