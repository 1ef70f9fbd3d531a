-- Ten most frequent raw values of sale category and city.
WITH counts AS (
    SELECT 'category' AS column_name, category AS value, count(*) AS count
    FROM historical_transactions WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'city_id', CAST(city_id AS VARCHAR), count(*)
    FROM historical_transactions WHERE city_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
    FROM counts
)
SELECT column_name, rank, value, count FROM ranked WHERE rank <= 10
