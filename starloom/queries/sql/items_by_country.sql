-- Units per country.
-- uses: described_sales
SELECT country, sum(quantity)::BIGINT AS total_sold_items
FROM described_sales
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST
