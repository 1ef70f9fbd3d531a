-- Merchant keys whose clean rows disagree.
WITH merchant_rows AS (
    SELECT lower(trim(merchant_id, ' ')) AS merchant_id, merchant_group_id,
           lower(trim(merchant_name, ' ')) AS merchant_name,
           lower(trim(category, ' ')) AS category,
           CAST(city_id AS VARCHAR) AS city_id, state_id, numerical_1, numerical_2,
           avg_sales_lag3, avg_purchases_lag3, active_months_lag12, most_recent_sales_range
    FROM merchants
),
distinct_rows AS (
    SELECT *, count(*) AS n FROM merchant_rows GROUP BY ALL
)
SELECT merchant_id, CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS distinct_rows,
       count(DISTINCT merchant_name) AS distinct_names
FROM distinct_rows GROUP BY merchant_id HAVING count(*) >= 2
