-- Raw demographic rows with one spelling per gender.
SELECT * REPLACE (
    coalesce(
        MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}[lower(trim(gen, ' '))],
        'n/a'
    ) AS gen
)
FROM erp_cust_az12
