-- The advice table: ranked sections and instalment figures.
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
),
profit AS (
    SELECT CAST(coalesce(sum(purchase_amount), 0) AS DOUBLE) AS s FROM sales WHERE installments > 1
)
SELECT section, CAST(pos AS INTEGER) AS position, item, CAST(t AS DOUBLE) AS amount, n AS num_sales,
       CASE section WHEN 'cities' THEN 'Focus on cities with the highest total sales.'
                    WHEN 'categories' THEN 'Focus on categories with the highest total sales.'
                    WHEN 'months' THEN 'Look for months with sales spikes or seasonality.'
                    ELSE 'Open during hours with the highest sales.' END AS recommendation
FROM ranked WHERE section = 'months' OR pos <= 5
UNION ALL
SELECT 'installments', p.position, p.item, p.amount, CAST(NULL AS BIGINT),
       CASE WHEN s * 0.25::DOUBLE - s * 0.5::DOUBLE * 0.229::DOUBLE > 0
            THEN 'Accepting installments is profitable under these assumptions.'
            ELSE 'Accepting installments may not be profitable under these assumptions.' END
FROM profit, (VALUES (1, 'installment_sales'), (2, 'gross_profit'), (3, 'expected_loss'),
                     (4, 'net_profit')) v(position, item),
     LATERAL (SELECT v.position AS position, v.item AS item,
                     CASE v.item WHEN 'installment_sales' THEN s
                                 WHEN 'gross_profit' THEN s * 0.25::DOUBLE
                                 WHEN 'expected_loss' THEN s * 0.5::DOUBLE * 0.229::DOUBLE
                                 ELSE s * 0.25::DOUBLE - s * 0.5::DOUBLE * 0.229::DOUBLE END AS amount) p
