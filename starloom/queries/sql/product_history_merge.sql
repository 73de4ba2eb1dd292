-- The product history as if the changes had been part of the full load.
-- uses: all_product_versions as crm_prd_info, silver_products
SELECT * FROM silver_products
