-- One numbered row per customer and combination of ERP matches.
-- uses: silver_customers, silver_demographics, silver_locations
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST)
        AS customer_key,
    *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry,
        if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr),
        cst_marital_status, bdate, cst_create_date
    FROM silver_customers
    LEFT JOIN silver_demographics ON silver_demographics.cid = cst_key
    LEFT JOIN silver_locations ON silver_locations.cid = cst_key
) AS matched(
    customer_id, customer_number, first_name, last_name, country,
    gender, marital_status, birthdate, create_date
)
