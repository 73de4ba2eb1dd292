-- Raw customer records with a decoded gender.
SELECT * REPLACE (
    coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM crm_cust_info
