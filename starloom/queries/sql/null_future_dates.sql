-- Raw demographic rows without birth dates after 2026-01-01.
SELECT * REPLACE (if(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate)
FROM erp_cust_az12
