-- Customer rows per gender.
-- uses: dim_customers
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY ALL ORDER BY 2 DESC
