-- Raw product versions with a decoded product line.
SELECT * REPLACE (
    coalesce(
        MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}
            [lower(trim(prd_line, ' '))],
        'n/a'
    ) AS prd_line
)
FROM crm_prd_info
