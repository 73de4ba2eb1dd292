-- Raw demographic rows without one leading prefix on the id.
SELECT * REPLACE (if(lower(cid[:3]) = 'nas', cid[4:], cid) AS cid)
FROM erp_cust_az12
