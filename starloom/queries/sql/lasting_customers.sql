-- The first ERP match of each customer, under its key from the key map.
-- uses: stable_customer_keys, silver_customers, silver_demographics, silver_locations
SELECT customer_key, customer_id, cst_key AS customer_number, cst_firstname AS first_name,
    cst_lastname AS last_name, cntry AS country,
    if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS gender, bdate AS birthdate
FROM silver_customers
JOIN stable_customer_keys ON customer_id = cst_id
LEFT JOIN silver_demographics ON silver_demographics.cid = cst_key
LEFT JOIN silver_locations ON silver_locations.cid = cst_key
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY country NULLS FIRST, gender, birthdate NULLS FIRST
) = 1
