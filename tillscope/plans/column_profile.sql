-- Type and null fraction of every raw column.
SELECT 'merchants' AS table_name, 1 AS position, 'merchant_id' AS column_name, 'string' AS data_type,
       1 - CAST(count(merchant_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 2 AS position, 'merchant_group_id' AS column_name, 'bigint' AS data_type,
       1 - CAST(count(merchant_group_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 3 AS position, 'merchant_name' AS column_name, 'string' AS data_type,
       1 - CAST(count(merchant_name) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 4 AS position, 'category' AS column_name, 'string' AS data_type,
       1 - CAST(count(category) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 5 AS position, 'city_id' AS column_name, 'int' AS data_type,
       1 - CAST(count(city_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 6 AS position, 'state_id' AS column_name, 'int' AS data_type,
       1 - CAST(count(state_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 7 AS position, 'numerical_1' AS column_name, 'double' AS data_type,
       1 - CAST(count(numerical_1) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 8 AS position, 'numerical_2' AS column_name, 'double' AS data_type,
       1 - CAST(count(numerical_2) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 9 AS position, 'avg_sales_lag3' AS column_name, 'double' AS data_type,
       1 - CAST(count(avg_sales_lag3) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 10 AS position, 'avg_purchases_lag3' AS column_name, 'double' AS data_type,
       1 - CAST(count(avg_purchases_lag3) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 11 AS position, 'active_months_lag12' AS column_name, 'int' AS data_type,
       1 - CAST(count(active_months_lag12) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 12 AS position, 'most_recent_sales_range' AS column_name, 'string' AS data_type,
       1 - CAST(count(most_recent_sales_range) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM merchants
UNION ALL
SELECT 'historical_transactions' AS table_name, 1 AS position, 'card_id' AS column_name, 'string' AS data_type,
       1 - CAST(count(card_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 2 AS position, 'authorized_flag' AS column_name, 'string' AS data_type,
       1 - CAST(count(authorized_flag) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 3 AS position, 'merchant_id' AS column_name, 'string' AS data_type,
       1 - CAST(count(merchant_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 4 AS position, 'city_id' AS column_name, 'int' AS data_type,
       1 - CAST(count(city_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 5 AS position, 'state_id' AS column_name, 'int' AS data_type,
       1 - CAST(count(state_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 6 AS position, 'category' AS column_name, 'string' AS data_type,
       1 - CAST(count(category) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 7 AS position, 'merchant_category_id' AS column_name, 'int' AS data_type,
       1 - CAST(count(merchant_category_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 8 AS position, 'subsector_id' AS column_name, 'int' AS data_type,
       1 - CAST(count(subsector_id) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 9 AS position, 'installments' AS column_name, 'int' AS data_type,
       1 - CAST(count(installments) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 10 AS position, 'month_lag' AS column_name, 'int' AS data_type,
       1 - CAST(count(month_lag) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 11 AS position, 'purchase_date' AS column_name, 'string' AS data_type,
       1 - CAST(count(purchase_date) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 12 AS position, 'purchase_amount' AS column_name, 'decimal(12,2)' AS data_type,
       1 - CAST(count(purchase_amount) AS DOUBLE) / nullif(count(*), 0) AS null_fraction FROM historical_transactions
