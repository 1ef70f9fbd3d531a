-- The clean merchant table after applying the change log.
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
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY change_seq DESC) AS rn
        FROM changes) WHERE rn = 1
)
SELECT coalesce(m.merchant_id, l.merchant_id) AS merchant_id, m.merchant_group_id,
       CASE WHEN l.merchant_id IS NOT NULL THEN l.merchant_name ELSE m.merchant_name END AS merchant_name,
       CASE WHEN l.merchant_id IS NOT NULL THEN l.category ELSE m.category END AS category,
       CASE WHEN l.merchant_id IS NOT NULL THEN l.city_id ELSE m.city_id END AS city_id,
       CASE WHEN l.merchant_id IS NOT NULL THEN l.state_id ELSE m.state_id END AS state_id,
       m.numerical_1, m.numerical_2, m.avg_sales_lag3, m.avg_purchases_lag3,
       m.active_months_lag12, m.most_recent_sales_range
FROM clean_merchants m FULL OUTER JOIN latest l ON m.merchant_id = l.merchant_id
WHERE l.op IS DISTINCT FROM 'delete'
