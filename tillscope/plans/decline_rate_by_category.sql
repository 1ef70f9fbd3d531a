-- Declined sales, their share and amount per category.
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
)
SELECT coalesce(category, 'Unknown category') AS category, count(*) AS num_sales,
       count(*) FILTER (WHERE authorized_flag = 'N') AS declined_sales,
       CAST(count(*) FILTER (WHERE authorized_flag = 'N') AS DOUBLE) / count(*) AS declined_share,
       CAST(sum(purchase_amount) FILTER (WHERE authorized_flag = 'N') AS DECIMAL(22,2)) AS declined_amount
FROM sales GROUP BY ALL
