-- Sales with one spelling per category, gaps filled from the merchant.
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
merchant_rows AS (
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
plain AS (
    SELECT category, nullif(trim(nfc_normalize(lower(category)), concat(
               chr(9), chr(10), chr(11), chr(12), chr(13), ' ', chr(133), chr(160), chr(5760),
               chr(8192), chr(8193), chr(8194), chr(8195), chr(8196), chr(8197), chr(8198),
               chr(8199), chr(8200), chr(8201), chr(8202), chr(8232), chr(8233), chr(8239),
               chr(8287), chr(12288))), '') AS plain
    FROM (SELECT category FROM sales UNION SELECT category FROM clean_merchants)
    WHERE category IS NOT NULL
),
frequent AS (
    SELECT merchant_id, plain FROM sales JOIN plain USING (category)
    WHERE merchant_id IS NOT NULL AND plain IS NOT NULL
    GROUP BY merchant_id, plain
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, plain) = 1
),
listed AS (SELECT merchant_id, plain FROM clean_merchants JOIN plain USING (category))
SELECT s.card_id, s.authorized_flag, s.merchant_id, s.city_id, s.state_id,
       coalesce(p.plain, f.plain, l.plain) AS category, s.merchant_category_id, s.subsector_id,
       s.installments, s.month_lag, s.purchase_date, s.purchase_amount,
       CASE WHEN p.plain IS NOT NULL THEN 'sale' WHEN f.plain IS NOT NULL THEN 'merchant_sales'
            WHEN l.plain IS NOT NULL THEN 'merchant_list' ELSE 'none' END AS category_source
FROM sales s LEFT JOIN plain p USING (category)
LEFT JOIN frequent f ON f.merchant_id = s.merchant_id
LEFT JOIN listed l ON l.merchant_id = s.merchant_id
