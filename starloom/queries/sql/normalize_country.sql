-- Raw location rows with one name per known country.
SELECT cid,
    coalesce(
        MAP {
            'de': 'Germany', 'germany': 'Germany',
            'us': 'United States', 'usa': 'United States', 'united states': 'United States'
        }[lower(trim(cntry, ' '))],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS cntry
FROM erp_loc_a101
