-- New sales labelled with the merchant name valid at purchase.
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
new_sales AS (
    SELECT card_id, authorized_flag,
           lower(trim(merchant_id, ' ')) AS merchant_id,
           CAST(city_id AS VARCHAR) AS city_id, state_id,
           lower(trim(category, ' ')) AS category,
           merchant_category_id, subsector_id, installments, month_lag,
           CASE WHEN regexp_full_match(purchase_date,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(purchase_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS purchase_date,
           purchase_amount, batch_id, ingested_at
    FROM new_transactions
),
kept AS (
    SELECT n.* FROM new_sales n
    JOIN (SELECT batch_id, max(ingested_at) AS ingested_at FROM new_transactions GROUP BY batch_id) l
      ON n.batch_id = l.batch_id AND n.ingested_at = l.ingested_at
),
best AS (
    SELECT k.*, (SELECT c.change_seq FROM changes c
                 WHERE c.merchant_id = k.merchant_id AND c.updated_at <= k.purchase_date
                 ORDER BY c.updated_at DESC, c.change_seq DESC LIMIT 1) AS seq
    FROM kept k
)
SELECT b.batch_id, b.card_id, b.merchant_id, b.purchase_date, b.purchase_amount, b.seq AS change_seq,
       CASE WHEN b.merchant_id IS NULL THEN NULL
            WHEN b.seq IS NOT NULL THEN CASE WHEN c.op = 'delete' THEN NULL ELSE c.merchant_name END
            ELSE m.merchant_name END AS merchant_name
FROM best b
LEFT JOIN changes c ON c.change_seq = b.seq
LEFT JOIN clean_merchants m ON m.merchant_id = b.merchant_id
