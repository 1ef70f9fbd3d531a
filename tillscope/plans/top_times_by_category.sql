-- Three best minutes of day per clean category.
WITH sales AS (
    SELECT card_id, authorized_flag,
           lower(trim(merchant_id, ' ')) AS merchant_id,
           CAST(city_id AS VARCHAR) AS city_id, state_id,
           lower(trim(category, ' ')) AS category,
           merchant_category_id, subsector_id, installments, month_lag,
           CASE WHEN regexp_full_match(purchase_date,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(purchase_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS purchase_date,
           purchase_amount
    FROM historical_transactions
),
totals AS (
    SELECT category, strftime(purchase_date, '%H%M') AS hour, sum(purchase_amount) AS total_sales
    FROM sales GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category
                                 ORDER BY total_sales DESC NULLS LAST, hour ASC NULLS LAST) AS rn
    FROM totals
)
SELECT category, hour, CAST(total_sales AS DECIMAL(22,2)) AS total_sales FROM ranked WHERE rn <= 3
ORDER BY category ASC NULLS FIRST, total_sales DESC NULLS LAST, hour ASC NULLS LAST
