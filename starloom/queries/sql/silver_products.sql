-- Every product version, ending on the day before the next of its raw key starts.
SELECT prd_id,
    translate(raw_key[:5], '-', '_') AS cat_id,
    raw_key[7:] AS prd_key,
    prd_nm, prd_cost, prd_line, prd_start_dt,
    lead(prd_start_dt - 1) OVER history AS prd_end_dt
FROM (
    SELECT prd_id, prd_key AS raw_key, prd_nm, prd_start_dt,
        coalesce(prd_cost, 0)::BIGINT AS prd_cost,
        coalesce(
            MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}
                [lower(trim(prd_line, ' '))],
            'n/a'
        ) AS prd_line
    FROM crm_prd_info
)
WINDOW history AS (
    PARTITION BY raw_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line
)
