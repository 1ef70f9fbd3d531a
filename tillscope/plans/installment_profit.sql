-- Profitability of sales paid in more than one instalment.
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
total AS (
    SELECT CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(22,2)) AS s FROM sales WHERE installments > 1
)
SELECT s AS installment_sales,
       CAST(s AS DOUBLE) * 0.25::DOUBLE AS gross_profit,
       CAST(s AS DOUBLE) * 0.5::DOUBLE * 0.229::DOUBLE AS expected_loss,
       CAST(s AS DOUBLE) * 0.25::DOUBLE - CAST(s AS DOUBLE) * 0.5::DOUBLE * 0.229::DOUBLE AS net_profit,
       CAST(s AS DOUBLE) * 0.25::DOUBLE - CAST(s AS DOUBLE) * 0.5::DOUBLE * 0.229::DOUBLE > 0 AS profitable
FROM total
