-- The views hold the same rows as the published tables.
-- uses: gold_publish
SELECT * FROM gold_publish
