-- Every location row with a bare id and a unified country.
-- uses: normalize_country
SELECT translate(cid, '-', '') AS cid, cntry
FROM normalize_country
