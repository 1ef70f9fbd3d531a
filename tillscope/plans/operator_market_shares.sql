-- Each city's and category's sales by operator, merchants linked by shared groups.
WITH RECURSIVE listed AS (
    SELECT DISTINCT lower(trim(merchant_id, ' ')) AS merchant_id, merchant_group_id
    FROM merchants WHERE merchant_id IS NOT NULL AND merchant_group_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.merchant_id AS a, b.merchant_id AS b
    FROM listed a JOIN listed b USING (merchant_group_id)
),
reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reachable r JOIN links l ON r.b = l.a
),
operators AS (SELECT a AS merchant_id, min(b) AS operator FROM reachable GROUP BY a),
sales AS (
    SELECT CAST(city_id AS VARCHAR) AS city_id, lower(trim(category, ' ')) AS category,
           lower(trim(merchant_id, ' ')) AS merchant_id
    FROM historical_transactions
    WHERE merchant_id IS NOT NULL AND city_id <> -1 AND trim(category, ' ') <> ''
),
shares AS (
    SELECT city_id, category, coalesce(operator, merchant_id) AS operator,
           count(DISTINCT merchant_id) AS num_merchants, count(*) AS n
    FROM sales LEFT JOIN operators USING (merchant_id) GROUP BY ALL
)
SELECT city_id, category, CAST(sum(num_merchants) AS BIGINT) AS num_merchants,
       count(*) AS num_operators, CAST(sum(n) AS BIGINT) AS num_sales,
       first(operator ORDER BY n DESC, operator) AS leader,
       max(n) / sum(n) AS leader_share, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM shares GROUP BY city_id, category
