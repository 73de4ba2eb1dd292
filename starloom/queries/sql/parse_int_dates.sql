-- Raw order lines with dates for the eight-digit numbers that name a real day.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    if(
        COLUMNS('_dt$') BETWEEN 10000000 AND 99999999,
        try_strptime(COLUMNS('_dt$')::VARCHAR, '%Y%m%d')::DATE,
        NULL
    ),
    * EXCLUDE (sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt)
FROM crm_sales_details
