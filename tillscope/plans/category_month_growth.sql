-- Month-over-month change of each category's sales.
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
monthly AS (
    SELECT coalesce(category, 'Unknown category') AS category,
           CAST(date_trunc('month', purchase_date) AS DATE) AS month_start,
           CAST(sum(purchase_amount) AS DECIMAL(22,2)) AS total_sales
    FROM sales WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT a.category, a.month_start, a.total_sales, b.total_sales AS prev_total,
       CASE WHEN b.total_sales <> 0
            THEN CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(abs(b.total_sales) AS DOUBLE)
       END AS growth
FROM monthly a LEFT JOIN monthly b
  ON a.category = b.category AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
