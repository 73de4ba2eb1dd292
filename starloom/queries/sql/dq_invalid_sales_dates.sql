-- Raw lines with an implausible due date or dates out of order.
SELECT COLUMNS('_dt$')
FROM crm_sales_details
WHERE sls_due_dt NOT BETWEEN 19000101 AND 20500101
    OR sls_ship_dt < sls_order_dt
    OR sls_due_dt < sls_order_dt
