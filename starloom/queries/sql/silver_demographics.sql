-- Every demographic row, cleansed as of 2026-01-01.
-- uses: normalize_erp_gender
SELECT if(lower(cid[:3]) = 'nas', cid[4:], cid) AS cid,
    if(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate,
    gen
FROM normalize_erp_gender
