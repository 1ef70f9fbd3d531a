-- Summary statistics of every numeric raw column.
SELECT 'merchants' AS table_name, 'merchant_group_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(merchant_group_id AS DOUBLE)) THEN NULL ELSE CAST(merchant_group_id AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'city_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(city_id AS DOUBLE)) THEN NULL ELSE CAST(city_id AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'state_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(state_id AS DOUBLE)) THEN NULL ELSE CAST(state_id AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'numerical_1' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(numerical_1 AS DOUBLE)) THEN NULL ELSE CAST(numerical_1 AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'numerical_2' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(numerical_2 AS DOUBLE)) THEN NULL ELSE CAST(numerical_2 AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'avg_sales_lag3' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(avg_sales_lag3 AS DOUBLE)) THEN NULL ELSE CAST(avg_sales_lag3 AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'avg_purchases_lag3' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(avg_purchases_lag3 AS DOUBLE)) THEN NULL ELSE CAST(avg_purchases_lag3 AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'merchants' AS table_name, 'active_months_lag12' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(active_months_lag12 AS DOUBLE)) THEN NULL ELSE CAST(active_months_lag12 AS DOUBLE) END AS v FROM merchants)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'city_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(city_id AS DOUBLE)) THEN NULL ELSE CAST(city_id AS DOUBLE) END AS v FROM historical_transactions)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'state_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(state_id AS DOUBLE)) THEN NULL ELSE CAST(state_id AS DOUBLE) END AS v FROM historical_transactions)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'merchant_category_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(merchant_category_id AS DOUBLE)) THEN NULL ELSE CAST(merchant_category_id AS DOUBLE) END AS v FROM historical_transactions)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'subsector_id' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(subsector_id AS DOUBLE)) THEN NULL ELSE CAST(subsector_id AS DOUBLE) END AS v FROM historical_transactions)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'installments' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(installments AS DOUBLE)) THEN NULL ELSE CAST(installments AS DOUBLE) END AS v FROM historical_transactions)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'month_lag' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(month_lag AS DOUBLE)) THEN NULL ELSE CAST(month_lag AS DOUBLE) END AS v FROM historical_transactions)
UNION ALL
SELECT 'historical_transactions' AS table_name, 'purchase_amount' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(purchase_amount AS DOUBLE)) THEN NULL ELSE CAST(purchase_amount AS DOUBLE) END AS v FROM historical_transactions)
