-- Sales count and total per amount band.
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
SELECT CASE WHEN purchase_amount IS NULL THEN 'missing'
            WHEN purchase_amount < 0 THEN 'negative'
            WHEN purchase_amount < 10 THEN '0-10'
            WHEN purchase_amount < 50 THEN '10-50'
            WHEN purchase_amount < 100 THEN '50-100'
            WHEN purchase_amount < 500 THEN '100-500'
            WHEN purchase_amount < 1000 THEN '500-1000'
            ELSE '1000+' END AS band,
       count(*) AS num_sales, CAST(sum(purchase_amount) AS DECIMAL(22,2)) AS total_sales
FROM sales GROUP BY ALL
