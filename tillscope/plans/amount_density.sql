-- Gaussian kernel density of raw sale amounts on 200 points.
WITH v AS (
    SELECT CAST(purchase_amount AS DOUBLE) AS v FROM historical_transactions
    WHERE purchase_amount IS NOT NULL
),
st AS (
    SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
           stddev_samp(v) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h
    FROM v
),
grid AS (
    SELECT i, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x
    FROM st, range(0, 200) g(i) WHERE n >= 2 AND s > 0
),
dens AS (
    SELECT i, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
    FROM grid, v, st GROUP BY i, x, n, h
)
SELECT CAST(i + 1 AS INTEGER) AS point, x, density, density * n * (hi - lo) / 50 AS scaled
FROM dens, st
