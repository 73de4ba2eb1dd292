-- The raw demographic rows of each id's latest state, and all rows without an id.
SELECT cid, bdate, gen
FROM (FROM erp_cust_az12 UNION ALL BY NAME FROM erp_cust_delta)
QUALIFY cid IS NULL OR delivered_at IS NOT DISTINCT FROM
    max(delivered_at) OVER (PARTITION BY if(lower(cid[:3]) = 'nas', cid[4:], cid))
