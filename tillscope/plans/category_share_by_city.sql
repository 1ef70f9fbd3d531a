-- Each category's share of its city's sales amount.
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
pairs AS (
    SELECT city_id, coalesce(category, 'Unknown category') AS category, count(*) AS num_sales,
           CAST(sum(purchase_amount) AS DECIMAL(22,2)) AS total_sales
    FROM sales GROUP BY ALL
)
SELECT city_id, category, num_sales, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY city_id) <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY city_id) AS DOUBLE)
       END AS share
FROM pairs
