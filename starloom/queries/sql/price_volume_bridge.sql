-- Each product's year next to its year before, summed per category.
-- uses: described_sales
WITH yearly AS (
    SELECT product_key, category, order_year, sum(sales_amount) AS revenue, sum(quantity) AS units
    FROM described_sales
    WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL
), compared AS (
    SELECT coalesce(later.order_year, earlier.order_year + 1) AS order_year,
        coalesce(later.category, earlier.category) AS category,
        earlier.revenue AS was, later.revenue AS now,
        (later.units - earlier.units) * earlier.revenue // earlier.units AS volume
    FROM yearly later
    FULL JOIN yearly earlier ON later.product_key IS NOT DISTINCT FROM earlier.product_key
        AND later.order_year = earlier.order_year + 1
)
SELECT order_year, category,
    coalesce(sum(was), 0)::BIGINT AS previous_sales,
    coalesce(sum(now) FILTER (was IS NULL), 0)::BIGINT AS new_sales,
    coalesce(sum(was) FILTER (now IS NULL), 0)::BIGINT AS lost_sales,
    coalesce(sum(volume), 0)::BIGINT AS volume_effect,
    coalesce(sum(now - was - volume), 0)::BIGINT AS price_effect,
    coalesce(sum(now), 0)::BIGINT AS current_sales
FROM compared
WHERE order_year > (SELECT min(order_year) FROM yearly)
    AND order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY order_year, category
