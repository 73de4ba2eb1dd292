-- Pairs of products in at least three orders.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS product FROM crm_sales_details)
    WHERE basket IS NOT NULL AND product IS NOT NULL
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.orders * b.orders) AS lift
FROM members AS a
JOIN members AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
