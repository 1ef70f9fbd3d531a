-- Fifty equal-width bins of raw sale amounts.
WITH v AS (
    SELECT CAST(purchase_amount AS DOUBLE) AS v FROM historical_transactions
    WHERE purchase_amount IS NOT NULL
),
r AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM v HAVING count(*) > 0
),
binned AS (
    SELECT least(greatest(floor((v - lo) / ((hi - lo) / 50)) + 1, 1), 50) AS bin, count(*) AS n
    FROM v, r GROUP BY ALL
)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 50) AS lower,
       lo + b.bin * ((hi - lo) / 50) AS upper, coalesce(n, 0) AS count
FROM r, range(1, 51) b(bin) LEFT JOIN binned ON binned.bin = b.bin
