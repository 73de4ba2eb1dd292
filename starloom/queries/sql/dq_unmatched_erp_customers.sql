-- Demographic rows whose bare id is no cleansed customer's number.
-- uses: strip_id_prefix, silver_customers
SELECT *
FROM strip_id_prefix
ANTI JOIN silver_customers ON cst_key = cid
WHERE cid IS NOT NULL
