-- The span of the birth dates, with ages in 2026.
-- uses: dim_customers
SELECT *,
    (2026 - year(oldest_customer))::INTEGER AS oldest_customer_age,
    (2026 - year(youngest_customer))::INTEGER AS youngest_customer_age
FROM (
    SELECT min(birthdate) AS oldest_customer, max(birthdate) AS youngest_customer
    FROM dim_customers
)
