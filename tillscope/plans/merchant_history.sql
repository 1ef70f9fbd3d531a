-- Versioned history of every merchant key.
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
),
changes AS (
    SELECT DISTINCT ON (change_seq) change_seq, lower(trim(merchant_id, ' ')) AS merchant_id, op,
           lower(trim(merchant_name, ' ')) AS merchant_name, lower(trim(category, ' ')) AS category,
           CAST(city_id AS VARCHAR) AS city_id, state_id, updated_at
    FROM merchant_updates
),
versions AS (
    SELECT merchant_id, 0 AS version, CAST(NULL AS BIGINT) AS change_seq, CAST(NULL AS VARCHAR) AS op,
           merchant_name, category, city_id, state_id, CAST(NULL AS TIMESTAMP) AS valid_from
    FROM clean_merchants
    UNION ALL
    SELECT merchant_id, row_number() OVER (PARTITION BY merchant_id ORDER BY change_seq),
           change_seq, op, merchant_name, category, city_id, state_id, updated_at
    FROM changes
)
SELECT merchant_id, CAST(version AS INTEGER) AS version, change_seq, op, merchant_name, category,
       city_id, state_id, valid_from,
       lead(valid_from) OVER w AS valid_to,
       (lead(version) OVER w IS NULL AND op IS DISTINCT FROM 'delete') AS is_current
FROM versions WINDOW w AS (PARTITION BY merchant_id ORDER BY version)
