-- Row count of every output of a full run.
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
labelled AS (
    SELECT s.*, m.merchant_name, coalesce(m.merchant_name, s.merchant_id) AS merchant
    FROM sales s LEFT JOIN clean_merchants m ON s.merchant_id = m.merchant_id
),
ranked AS (
    SELECT 'cities' AS section, CAST(city_id AS VARCHAR) AS item, sum(purchase_amount) AS t, count(*) AS n,
           row_number() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST, CAST(city_id AS VARCHAR) ASC NULLS LAST) AS pos
    FROM sales GROUP BY city_id
    UNION ALL
    SELECT 'categories', coalesce(category, 'Unknown category'), sum(purchase_amount), count(*),
           row_number() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST, coalesce(category, 'Unknown category') ASC NULLS LAST)
    FROM sales GROUP BY coalesce(category, 'Unknown category')
    UNION ALL
    SELECT 'months', strftime(purchase_date, '%b %Y'), sum(purchase_amount), count(*),
           row_number() OVER (ORDER BY strftime(purchase_date, '%b %Y') ASC NULLS FIRST)
    FROM sales GROUP BY strftime(purchase_date, '%b %Y')
    UNION ALL
    SELECT 'hours', strftime(purchase_date, '%H%M'), sum(purchase_amount), count(*),
           row_number() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST, strftime(purchase_date, '%H%M') ASC NULLS LAST)
    FROM sales GROUP BY strftime(purchase_date, '%H%M')
)
SELECT 'prepare_merchants' AS output, (SELECT count(*) FROM clean_merchants) AS rows
UNION ALL SELECT 'prepare_transactions', (SELECT count(*) FROM sales)
UNION ALL SELECT 'top_merchants', (SELECT least(5, count(DISTINCT coalesce(merchant, '<null>'))) FROM labelled)
UNION ALL SELECT 'avg_sale_by_merchant_state', (SELECT count(*) FROM (SELECT DISTINCT merchant, state_id FROM labelled))
UNION ALL SELECT 'top_times_by_category', (SELECT CAST(sum(least(3, h)) AS BIGINT) FROM (
    SELECT count(DISTINCT coalesce(strftime(purchase_date, '%H%M'), '<null>')) AS h FROM sales GROUP BY category))
UNION ALL SELECT 'popular_merchant_by_city', (SELECT count(DISTINCT coalesce(city_id, '<null>')) FROM sales)
UNION ALL SELECT 'city_category_counts', (SELECT count(*) FROM (
    SELECT DISTINCT city_id, coalesce(category, 'Unknown category') FROM sales))
UNION ALL SELECT 'top_cities', (SELECT least(5, count(*)) FROM ranked WHERE section = 'cities')
UNION ALL SELECT 'top_categories', (SELECT least(5, count(*)) FROM ranked WHERE section = 'categories')
UNION ALL SELECT 'monthly_sales', (SELECT count(*) FROM ranked WHERE section = 'months')
UNION ALL SELECT 'top_times', (SELECT least(5, count(*)) FROM ranked WHERE section = 'hours')
UNION ALL SELECT 'installment_profit', 1
UNION ALL SELECT 'advice_report', (SELECT count(*) + 4 FROM ranked WHERE section = 'months' OR pos <= 5)
