-- The seven headline measures.
-- uses: total_sales, total_quantity, average_price, total_orders, total_products
-- uses: total_customers
SELECT *
FROM (
    VALUES ('TotalSales', (FROM total_sales)),
        ('TotalQuantity', (FROM total_quantity)),
        ('AveragePrice', (FROM average_price)),
        ('TotalOrders', (FROM total_orders)),
        ('TotalProduct', (FROM total_products)),
        ('TotalCustomer', (FROM total_customers)),
        ('TotalCustomersPlaceOrder', (SELECT count(customer_key) FROM fact_sales))
) AS measures(measure_name, measure_value)
