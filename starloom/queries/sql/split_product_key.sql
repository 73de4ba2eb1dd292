-- Raw product versions with the key cut in two.
SELECT * REPLACE (raw.prd_key[7:] AS prd_key), translate(raw.prd_key[:5], '-', '_') AS cat_id
FROM crm_prd_info AS raw
