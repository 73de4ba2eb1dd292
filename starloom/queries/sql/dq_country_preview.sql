-- The distinct cleansed countries.
-- uses: silver_locations
SELECT cntry FROM silver_locations GROUP BY ALL ORDER BY ALL
