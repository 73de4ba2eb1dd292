-- Raw location rows without dashes in the id.
SELECT translate(cid, '-', '') AS cid, cntry
FROM erp_loc_a101
