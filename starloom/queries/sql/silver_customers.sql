-- The greatest cleansed record among the latest of each customer id.
SELECT DISTINCT ON (cst_id) *
FROM (
    SELECT * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'s': 'Single', 'm': 'Maried'}[lower(trim(cst_marital_status, ' '))], 'n/a')
            AS cst_marital_status,
        coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
    )
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
)
ORDER BY cst_id, cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
    cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
    cst_marital_status DESC, cst_gndr DESC
