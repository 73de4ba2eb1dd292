-- Each month's lines before and after the merge. Both states are cleansed side by side.
-- uses: order_lines_of_both_states as crm_sales_details, silver_sales
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    sum(held_before)::BIGINT AS lines_before,
    sum(removed)::BIGINT AS lines_removed,
    sum(added)::BIGINT AS lines_added,
    sum(held_after)::BIGINT AS lines_after,
    coalesce(sum(held_before * sls_sales), 0)::BIGINT AS sales_before,
    coalesce(sum(removed * sls_sales), 0)::BIGINT AS sales_removed,
    coalesce(sum(added * sls_sales), 0)::BIGINT AS sales_added,
    coalesce(sum(held_after * sls_sales), 0)::BIGINT AS sales_after,
    count(DISTINCT sls_ord_num) FILTER (held_before <> held_after) AS changed_orders
FROM (
    SELECT *, greatest(held_before - held_after, 0) AS removed,
        greatest(held_after - held_before, 0) AS added
    FROM (
        SELECT * EXCLUDE (is_merged),
            count(*) FILTER (NOT is_merged) AS held_before, count(*) FILTER (is_merged) AS held_after
        FROM silver_sales
        GROUP BY ALL
    )
)
GROUP BY order_month
