-- Each category's share, rounded in whole hundredths of a percent.
-- uses: revenue_by_category
SELECT category, part::BIGINT AS total_sales, whole::BIGINT AS overall_sales,
    concat(
        if(hundredths > 0 AND sign(part) <> sign(whole), '-', ''),
        hundredths // 100,
        rtrim(rtrim('.' || lpad((hundredths % 100)::VARCHAR, 2, '0'), '0'), '.'),
        '%'
    ) AS percentage_of_total
FROM (
    SELECT category, total_revenue::HUGEINT AS part, sum(total_revenue) OVER () AS whole,
        (20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0) AS hundredths
    FROM revenue_by_category
)
ORDER BY 2 DESC NULLS LAST
