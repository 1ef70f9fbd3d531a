-- Instalment payments by the month in which they are due.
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
parts AS (
    SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start,
           CAST(purchase_amount AS DOUBLE) / installments AS amount, installments AS n,
           unnest(range(1, installments + 1)) AS k
    FROM sales WHERE installments > 1 AND purchase_amount IS NOT NULL
)
SELECT CAST(month_start + to_months(CAST(k - 1 AS INT)) AS DATE) AS due_month,
       count(*) AS num_parts, sum(amount) AS due_amount,
       sum(amount * (1 - 0.229 * least(greatest(k - n / 2, 0), 1))) AS expected_amount
FROM parts GROUP BY due_month
