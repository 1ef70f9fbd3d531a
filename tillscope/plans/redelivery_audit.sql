-- Rows that each redelivery dropped and added against the delivery it replaces.
WITH deliveries AS (
    SELECT batch_id, ingested_at,
           lag(ingested_at) OVER (PARTITION BY batch_id ORDER BY ingested_at) AS replaced_at
    FROM (SELECT DISTINCT batch_id, ingested_at FROM new_transactions)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, ingested_at, card_id, authorized_flag, merchant_id, city_id, state_id, category, merchant_category_id,
           subsector_id, installments, month_lag, purchase_date, purchase_amount) AS copy FROM new_transactions
),
later AS (SELECT d.replaced_at, n.* FROM numbered n JOIN deliveries d USING (batch_id, ingested_at)
          WHERE d.replaced_at IS NOT NULL),
earlier AS (SELECT d.ingested_at AS next_at, n.* FROM numbered n
            JOIN deliveries d ON d.batch_id = n.batch_id AND d.replaced_at = n.ingested_at),
dropped AS (
    SELECT batch_id, next_at AS ingested_at, count(*) AS n FROM (
        SELECT batch_id, next_at, copy, card_id, authorized_flag, merchant_id, city_id, state_id, category, merchant_category_id,
           subsector_id, installments, month_lag, purchase_date, purchase_amount FROM earlier
        EXCEPT SELECT batch_id, ingested_at, copy, card_id, authorized_flag, merchant_id, city_id, state_id, category, merchant_category_id,
           subsector_id, installments, month_lag, purchase_date, purchase_amount FROM later) GROUP BY ALL
),
added AS (
    SELECT batch_id, ingested_at, count(*) AS n FROM (
        SELECT batch_id, ingested_at, copy, card_id, authorized_flag, merchant_id, city_id, state_id, category, merchant_category_id,
           subsector_id, installments, month_lag, purchase_date, purchase_amount FROM later
        EXCEPT SELECT batch_id, next_at, copy, card_id, authorized_flag, merchant_id, city_id, state_id, category, merchant_category_id,
           subsector_id, installments, month_lag, purchase_date, purchase_amount FROM earlier) GROUP BY ALL
),
before AS (SELECT batch_id, next_at AS ingested_at, count(*) AS n,
                  coalesce(sum(purchase_amount), 0) AS amount FROM earlier GROUP BY ALL),
after AS (SELECT batch_id, ingested_at, replaced_at, count(*) AS n,
                 coalesce(sum(purchase_amount), 0) AS amount FROM later GROUP BY ALL)
SELECT batch_id, ingested_at, replaced_at, b.n AS rows_before, a.n AS rows_after,
       coalesce(d.n, 0) AS rows_dropped, coalesce(x.n, 0) AS rows_added,
       CAST(a.amount - b.amount AS DECIMAL(22,2)) AS amount_change
FROM after a JOIN before b USING (batch_id, ingested_at)
LEFT JOIN dropped d USING (batch_id, ingested_at) LEFT JOIN added x USING (batch_id, ingested_at)
