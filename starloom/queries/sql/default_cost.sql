-- Raw product versions with 0 for a missing cost.
SELECT * REPLACE (coalesce(prd_cost, 0)::BIGINT AS prd_cost)
FROM crm_prd_info
