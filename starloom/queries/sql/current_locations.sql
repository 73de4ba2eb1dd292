-- The raw location rows of each id's latest state, and all rows without an id.
SELECT cid, cntry
FROM (FROM erp_loc_a101 UNION ALL BY NAME FROM erp_loc_delta)
QUALIFY cid IS NULL OR delivered_at IS NOT DISTINCT FROM
    max(delivered_at) OVER (PARTITION BY translate(cid, '-', ''))
