-- Position, type, nulls and distinct values of each customer column.
-- uses: dim_customers
SELECT column_name, ordinal, data_type,
    (SELECT count(*) FROM dim_customers) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM (
    VALUES ('customer_key', 1, 'bigint'), ('customer_id', 2, 'bigint'),
        ('customer_number', 3, 'string'), ('first_name', 4, 'string'), ('last_name', 5, 'string'),
        ('country', 6, 'string'), ('gender', 7, 'string'), ('marital_status', 8, 'string'),
        ('birthdate', 9, 'date'), ('create_date', 10, 'date')
) AS declared(column_name, ordinal, data_type)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE value
) USING (column_name)
GROUP BY column_name, ordinal, data_type
