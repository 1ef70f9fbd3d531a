-- Sales of every category in every city against its share of the whole market.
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
known AS (
    SELECT * FROM sales
    WHERE city_id IS NOT NULL AND city_id <> '-1' AND category IS NOT NULL AND category <> ''
),
cities AS (SELECT city_id, coalesce(sum(purchase_amount), 0) AS total FROM known GROUP BY city_id),
categories AS (
    SELECT category, coalesce(sum(purchase_amount), 0) AS total FROM known GROUP BY category
),
pairs AS (
    SELECT city_id, category, count(DISTINCT merchant_id) AS num_merchants,
           coalesce(sum(purchase_amount), 0) AS total
    FROM known GROUP BY city_id, category
),
grid AS (
    SELECT c.city_id, k.category, coalesce(p.num_merchants, 0) AS num_merchants,
           CAST(coalesce(p.total, 0) AS DECIMAL(22,2)) AS total_sales,
           CAST(c.total AS DOUBLE) * CAST(k.total AS DOUBLE)
             / nullif(CAST((SELECT sum(total) FROM cities) AS DOUBLE), 0) AS expected_sales
    FROM cities c CROSS JOIN categories k LEFT JOIN pairs p USING (city_id, category)
)
SELECT *, expected_sales - CAST(total_sales AS DOUBLE) AS gap FROM grid
