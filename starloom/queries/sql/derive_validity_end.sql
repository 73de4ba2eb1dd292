-- Raw product versions that end on the day before their successor starts.
SELECT * REPLACE (lead(prd_start_dt - 1) OVER history AS prd_end_dt)
FROM crm_prd_info
WINDOW history AS (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST
)
