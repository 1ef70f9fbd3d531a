-- Raw sales per calendar month, gap months as zero.
WITH months AS (
    SELECT CAST(date_trunc('month', try_strptime(replace(purchase_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS DATE) AS m
    FROM historical_transactions
    WHERE regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
),
counts AS (SELECT m, count(*) AS n FROM months WHERE m IS NOT NULL GROUP BY m),
span AS (
    SELECT min(m) AS first, max(m) AS last FROM counts HAVING count(*) > 0
)
SELECT last_day(CAST(g.m AS DATE)) AS month_end, coalesce(n, 0) AS num_sales
FROM span, generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
LEFT JOIN counts ON counts.m = CAST(g.m AS DATE)
