-- The clean merchant table: one row per clean key.
WITH merchant_rows AS (
    SELECT lower(trim(merchant_id, ' ')) AS merchant_id, merchant_group_id,
           lower(trim(merchant_name, ' ')) AS merchant_name,
           lower(trim(category, ' ')) AS category,
           CAST(city_id AS VARCHAR) AS city_id, state_id, numerical_1, numerical_2,
           avg_sales_lag3, avg_purchases_lag3, active_months_lag12, most_recent_sales_range
    FROM merchants
),
clean_merchants AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY merchant_id
            ORDER BY merchant_group_id NULLS LAST, merchant_name NULLS LAST,
                     category NULLS LAST, city_id NULLS LAST, state_id NULLS LAST,
                     numerical_1 NULLS LAST, numerical_2 NULLS LAST,
                     avg_sales_lag3 NULLS LAST, avg_purchases_lag3 NULLS LAST,
                     active_months_lag12 NULLS LAST, most_recent_sales_range NULLS LAST) AS rn
        FROM merchant_rows) WHERE rn = 1
)
SELECT * FROM clean_merchants
