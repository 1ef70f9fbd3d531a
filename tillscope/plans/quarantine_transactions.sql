-- Raw sales set aside per fault, one row per (sale, reason).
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
           , purchase_date AS raw_date
    FROM historical_transactions
)
SELECT card_id, merchant_id, city_id, raw_date AS purchase_date, purchase_amount, 'no_merchant' AS reason
FROM sales WHERE merchant_id IS NULL OR merchant_id = ''
UNION ALL
SELECT card_id, merchant_id, city_id, raw_date, purchase_amount, 'bad_date'
FROM sales WHERE purchase_date IS NULL
UNION ALL
SELECT card_id, merchant_id, city_id, raw_date, purchase_amount, 'no_amount'
FROM sales WHERE purchase_amount IS NULL
