-- Counts and most frequent value of every string raw column.
SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, count(merchant_id) AS count,
       count(DISTINCT merchant_id) AS unique,
       (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id ORDER BY count(*) DESC, merchant_id LIMIT 1) AS top,
       (SELECT count(*) FROM merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id ORDER BY count(*) DESC, merchant_id LIMIT 1) AS freq
FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_name' AS column_name, count(merchant_name) AS count,
       count(DISTINCT merchant_name) AS unique,
       (SELECT merchant_name FROM merchants WHERE merchant_name IS NOT NULL GROUP BY merchant_name ORDER BY count(*) DESC, merchant_name LIMIT 1) AS top,
       (SELECT count(*) FROM merchants WHERE merchant_name IS NOT NULL GROUP BY merchant_name ORDER BY count(*) DESC, merchant_name LIMIT 1) AS freq
FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'category' AS column_name, count(category) AS count,
       count(DISTINCT category) AS unique,
       (SELECT category FROM merchants WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top,
       (SELECT count(*) FROM merchants WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS freq
FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'most_recent_sales_range' AS column_name, count(most_recent_sales_range) AS count,
       count(DISTINCT most_recent_sales_range) AS unique,
       (SELECT most_recent_sales_range FROM merchants WHERE most_recent_sales_range IS NOT NULL GROUP BY most_recent_sales_range ORDER BY count(*) DESC, most_recent_sales_range LIMIT 1) AS top,
       (SELECT count(*) FROM merchants WHERE most_recent_sales_range IS NOT NULL GROUP BY most_recent_sales_range ORDER BY count(*) DESC, most_recent_sales_range LIMIT 1) AS freq
FROM merchants
UNION ALL
SELECT 'historical_transactions' AS table_name, 'card_id' AS column_name, count(card_id) AS count,
       count(DISTINCT card_id) AS unique,
       (SELECT card_id FROM historical_transactions WHERE card_id IS NOT NULL GROUP BY card_id ORDER BY count(*) DESC, card_id LIMIT 1) AS top,
       (SELECT count(*) FROM historical_transactions WHERE card_id IS NOT NULL GROUP BY card_id ORDER BY count(*) DESC, card_id LIMIT 1) AS freq
FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 'authorized_flag' AS column_name, count(authorized_flag) AS count,
       count(DISTINCT authorized_flag) AS unique,
       (SELECT authorized_flag FROM historical_transactions WHERE authorized_flag IS NOT NULL GROUP BY authorized_flag ORDER BY count(*) DESC, authorized_flag LIMIT 1) AS top,
       (SELECT count(*) FROM historical_transactions WHERE authorized_flag IS NOT NULL GROUP BY authorized_flag ORDER BY count(*) DESC, authorized_flag LIMIT 1) AS freq
FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 'merchant_id' AS column_name, count(merchant_id) AS count,
       count(DISTINCT merchant_id) AS unique,
       (SELECT merchant_id FROM historical_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id ORDER BY count(*) DESC, merchant_id LIMIT 1) AS top,
       (SELECT count(*) FROM historical_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id ORDER BY count(*) DESC, merchant_id LIMIT 1) AS freq
FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 'category' AS column_name, count(category) AS count,
       count(DISTINCT category) AS unique,
       (SELECT category FROM historical_transactions WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top,
       (SELECT count(*) FROM historical_transactions WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS freq
FROM historical_transactions
UNION ALL
SELECT 'historical_transactions' AS table_name, 'purchase_date' AS column_name, count(purchase_date) AS count,
       count(DISTINCT purchase_date) AS unique,
       (SELECT purchase_date FROM historical_transactions WHERE purchase_date IS NOT NULL GROUP BY purchase_date ORDER BY count(*) DESC, purchase_date LIMIT 1) AS top,
       (SELECT count(*) FROM historical_transactions WHERE purchase_date IS NOT NULL GROUP BY purchase_date ORDER BY count(*) DESC, purchase_date LIMIT 1) AS freq
FROM historical_transactions
