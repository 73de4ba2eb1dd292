-- Cleansed versions of negative length.
-- uses: silver_products
SELECT prd_id, prd_start_dt, prd_end_dt
FROM silver_products
WHERE prd_end_dt - prd_start_dt < 0
