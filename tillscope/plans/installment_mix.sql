-- Sales and amount per instalment count.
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
SELECT installments, count(*) AS num_sales, CAST(sum(purchase_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share_of_sales
FROM sales GROUP BY installments
