-- Raw customer records with a decoded marital status.
SELECT * REPLACE (
    coalesce(MAP {'s': 'Single', 'm': 'Maried'}[lower(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status
)
FROM crm_cust_info
