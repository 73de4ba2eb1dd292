-- Raw birth dates outside the plausible range, as of 2026-01-01.
SELECT *
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-01'
