-- Pearson correlation of every pair of numeric merchant columns.
WITH m AS (
    SELECT CASE WHEN isfinite(CAST(merchant_group_id AS DOUBLE)) THEN CAST(merchant_group_id AS DOUBLE) END AS merchant_group_id,
           CASE WHEN isfinite(CAST(city_id AS DOUBLE)) THEN CAST(city_id AS DOUBLE) END AS city_id,
           CASE WHEN isfinite(CAST(state_id AS DOUBLE)) THEN CAST(state_id AS DOUBLE) END AS state_id,
           CASE WHEN isfinite(CAST(numerical_1 AS DOUBLE)) THEN CAST(numerical_1 AS DOUBLE) END AS numerical_1,
           CASE WHEN isfinite(CAST(numerical_2 AS DOUBLE)) THEN CAST(numerical_2 AS DOUBLE) END AS numerical_2,
           CASE WHEN isfinite(CAST(avg_sales_lag3 AS DOUBLE)) THEN CAST(avg_sales_lag3 AS DOUBLE) END AS avg_sales_lag3,
           CASE WHEN isfinite(CAST(avg_purchases_lag3 AS DOUBLE)) THEN CAST(avg_purchases_lag3 AS DOUBLE) END AS avg_purchases_lag3,
           CASE WHEN isfinite(CAST(active_months_lag12 AS DOUBLE)) THEN CAST(active_months_lag12 AS DOUBLE) END AS active_months_lag12
    FROM merchants
)
SELECT 'merchant_group_id' AS column_a, 'merchant_group_id' AS column_b, CASE WHEN regr_sxx(merchant_group_id, merchant_group_id) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'merchant_group_id', 'city_id', CASE WHEN regr_sxx(merchant_group_id, city_id) > 0 AND regr_syy(merchant_group_id, city_id) > 0 THEN regr_sxy(merchant_group_id, city_id) / sqrt(regr_sxx(merchant_group_id, city_id) * regr_syy(merchant_group_id, city_id)) END FROM m
UNION ALL
SELECT 'merchant_group_id', 'state_id', CASE WHEN regr_sxx(merchant_group_id, state_id) > 0 AND regr_syy(merchant_group_id, state_id) > 0 THEN regr_sxy(merchant_group_id, state_id) / sqrt(regr_sxx(merchant_group_id, state_id) * regr_syy(merchant_group_id, state_id)) END FROM m
UNION ALL
SELECT 'merchant_group_id', 'numerical_1', CASE WHEN regr_sxx(merchant_group_id, numerical_1) > 0 AND regr_syy(merchant_group_id, numerical_1) > 0 THEN regr_sxy(merchant_group_id, numerical_1) / sqrt(regr_sxx(merchant_group_id, numerical_1) * regr_syy(merchant_group_id, numerical_1)) END FROM m
UNION ALL
SELECT 'merchant_group_id', 'numerical_2', CASE WHEN regr_sxx(merchant_group_id, numerical_2) > 0 AND regr_syy(merchant_group_id, numerical_2) > 0 THEN regr_sxy(merchant_group_id, numerical_2) / sqrt(regr_sxx(merchant_group_id, numerical_2) * regr_syy(merchant_group_id, numerical_2)) END FROM m
UNION ALL
SELECT 'merchant_group_id', 'avg_sales_lag3', CASE WHEN regr_sxx(merchant_group_id, avg_sales_lag3) > 0 AND regr_syy(merchant_group_id, avg_sales_lag3) > 0 THEN regr_sxy(merchant_group_id, avg_sales_lag3) / sqrt(regr_sxx(merchant_group_id, avg_sales_lag3) * regr_syy(merchant_group_id, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'merchant_group_id', 'avg_purchases_lag3', CASE WHEN regr_sxx(merchant_group_id, avg_purchases_lag3) > 0 AND regr_syy(merchant_group_id, avg_purchases_lag3) > 0 THEN regr_sxy(merchant_group_id, avg_purchases_lag3) / sqrt(regr_sxx(merchant_group_id, avg_purchases_lag3) * regr_syy(merchant_group_id, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'merchant_group_id', 'active_months_lag12', CASE WHEN regr_sxx(merchant_group_id, active_months_lag12) > 0 AND regr_syy(merchant_group_id, active_months_lag12) > 0 THEN regr_sxy(merchant_group_id, active_months_lag12) / sqrt(regr_sxx(merchant_group_id, active_months_lag12) * regr_syy(merchant_group_id, active_months_lag12)) END FROM m
UNION ALL
SELECT 'city_id', 'merchant_group_id', CASE WHEN regr_sxx(city_id, merchant_group_id) > 0 AND regr_syy(city_id, merchant_group_id) > 0 THEN regr_sxy(city_id, merchant_group_id) / sqrt(regr_sxx(city_id, merchant_group_id) * regr_syy(city_id, merchant_group_id)) END FROM m
UNION ALL
SELECT 'city_id' AS column_a, 'city_id' AS column_b, CASE WHEN regr_sxx(city_id, city_id) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'city_id', 'state_id', CASE WHEN regr_sxx(city_id, state_id) > 0 AND regr_syy(city_id, state_id) > 0 THEN regr_sxy(city_id, state_id) / sqrt(regr_sxx(city_id, state_id) * regr_syy(city_id, state_id)) END FROM m
UNION ALL
SELECT 'city_id', 'numerical_1', CASE WHEN regr_sxx(city_id, numerical_1) > 0 AND regr_syy(city_id, numerical_1) > 0 THEN regr_sxy(city_id, numerical_1) / sqrt(regr_sxx(city_id, numerical_1) * regr_syy(city_id, numerical_1)) END FROM m
UNION ALL
SELECT 'city_id', 'numerical_2', CASE WHEN regr_sxx(city_id, numerical_2) > 0 AND regr_syy(city_id, numerical_2) > 0 THEN regr_sxy(city_id, numerical_2) / sqrt(regr_sxx(city_id, numerical_2) * regr_syy(city_id, numerical_2)) END FROM m
UNION ALL
SELECT 'city_id', 'avg_sales_lag3', CASE WHEN regr_sxx(city_id, avg_sales_lag3) > 0 AND regr_syy(city_id, avg_sales_lag3) > 0 THEN regr_sxy(city_id, avg_sales_lag3) / sqrt(regr_sxx(city_id, avg_sales_lag3) * regr_syy(city_id, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'city_id', 'avg_purchases_lag3', CASE WHEN regr_sxx(city_id, avg_purchases_lag3) > 0 AND regr_syy(city_id, avg_purchases_lag3) > 0 THEN regr_sxy(city_id, avg_purchases_lag3) / sqrt(regr_sxx(city_id, avg_purchases_lag3) * regr_syy(city_id, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'city_id', 'active_months_lag12', CASE WHEN regr_sxx(city_id, active_months_lag12) > 0 AND regr_syy(city_id, active_months_lag12) > 0 THEN regr_sxy(city_id, active_months_lag12) / sqrt(regr_sxx(city_id, active_months_lag12) * regr_syy(city_id, active_months_lag12)) END FROM m
UNION ALL
SELECT 'state_id', 'merchant_group_id', CASE WHEN regr_sxx(state_id, merchant_group_id) > 0 AND regr_syy(state_id, merchant_group_id) > 0 THEN regr_sxy(state_id, merchant_group_id) / sqrt(regr_sxx(state_id, merchant_group_id) * regr_syy(state_id, merchant_group_id)) END FROM m
UNION ALL
SELECT 'state_id', 'city_id', CASE WHEN regr_sxx(state_id, city_id) > 0 AND regr_syy(state_id, city_id) > 0 THEN regr_sxy(state_id, city_id) / sqrt(regr_sxx(state_id, city_id) * regr_syy(state_id, city_id)) END FROM m
UNION ALL
SELECT 'state_id' AS column_a, 'state_id' AS column_b, CASE WHEN regr_sxx(state_id, state_id) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'state_id', 'numerical_1', CASE WHEN regr_sxx(state_id, numerical_1) > 0 AND regr_syy(state_id, numerical_1) > 0 THEN regr_sxy(state_id, numerical_1) / sqrt(regr_sxx(state_id, numerical_1) * regr_syy(state_id, numerical_1)) END FROM m
UNION ALL
SELECT 'state_id', 'numerical_2', CASE WHEN regr_sxx(state_id, numerical_2) > 0 AND regr_syy(state_id, numerical_2) > 0 THEN regr_sxy(state_id, numerical_2) / sqrt(regr_sxx(state_id, numerical_2) * regr_syy(state_id, numerical_2)) END FROM m
UNION ALL
SELECT 'state_id', 'avg_sales_lag3', CASE WHEN regr_sxx(state_id, avg_sales_lag3) > 0 AND regr_syy(state_id, avg_sales_lag3) > 0 THEN regr_sxy(state_id, avg_sales_lag3) / sqrt(regr_sxx(state_id, avg_sales_lag3) * regr_syy(state_id, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'state_id', 'avg_purchases_lag3', CASE WHEN regr_sxx(state_id, avg_purchases_lag3) > 0 AND regr_syy(state_id, avg_purchases_lag3) > 0 THEN regr_sxy(state_id, avg_purchases_lag3) / sqrt(regr_sxx(state_id, avg_purchases_lag3) * regr_syy(state_id, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'state_id', 'active_months_lag12', CASE WHEN regr_sxx(state_id, active_months_lag12) > 0 AND regr_syy(state_id, active_months_lag12) > 0 THEN regr_sxy(state_id, active_months_lag12) / sqrt(regr_sxx(state_id, active_months_lag12) * regr_syy(state_id, active_months_lag12)) END FROM m
UNION ALL
SELECT 'numerical_1', 'merchant_group_id', CASE WHEN regr_sxx(numerical_1, merchant_group_id) > 0 AND regr_syy(numerical_1, merchant_group_id) > 0 THEN regr_sxy(numerical_1, merchant_group_id) / sqrt(regr_sxx(numerical_1, merchant_group_id) * regr_syy(numerical_1, merchant_group_id)) END FROM m
UNION ALL
SELECT 'numerical_1', 'city_id', CASE WHEN regr_sxx(numerical_1, city_id) > 0 AND regr_syy(numerical_1, city_id) > 0 THEN regr_sxy(numerical_1, city_id) / sqrt(regr_sxx(numerical_1, city_id) * regr_syy(numerical_1, city_id)) END FROM m
UNION ALL
SELECT 'numerical_1', 'state_id', CASE WHEN regr_sxx(numerical_1, state_id) > 0 AND regr_syy(numerical_1, state_id) > 0 THEN regr_sxy(numerical_1, state_id) / sqrt(regr_sxx(numerical_1, state_id) * regr_syy(numerical_1, state_id)) END FROM m
UNION ALL
SELECT 'numerical_1' AS column_a, 'numerical_1' AS column_b, CASE WHEN regr_sxx(numerical_1, numerical_1) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'numerical_1', 'numerical_2', CASE WHEN regr_sxx(numerical_1, numerical_2) > 0 AND regr_syy(numerical_1, numerical_2) > 0 THEN regr_sxy(numerical_1, numerical_2) / sqrt(regr_sxx(numerical_1, numerical_2) * regr_syy(numerical_1, numerical_2)) END FROM m
UNION ALL
SELECT 'numerical_1', 'avg_sales_lag3', CASE WHEN regr_sxx(numerical_1, avg_sales_lag3) > 0 AND regr_syy(numerical_1, avg_sales_lag3) > 0 THEN regr_sxy(numerical_1, avg_sales_lag3) / sqrt(regr_sxx(numerical_1, avg_sales_lag3) * regr_syy(numerical_1, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'numerical_1', 'avg_purchases_lag3', CASE WHEN regr_sxx(numerical_1, avg_purchases_lag3) > 0 AND regr_syy(numerical_1, avg_purchases_lag3) > 0 THEN regr_sxy(numerical_1, avg_purchases_lag3) / sqrt(regr_sxx(numerical_1, avg_purchases_lag3) * regr_syy(numerical_1, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'numerical_1', 'active_months_lag12', CASE WHEN regr_sxx(numerical_1, active_months_lag12) > 0 AND regr_syy(numerical_1, active_months_lag12) > 0 THEN regr_sxy(numerical_1, active_months_lag12) / sqrt(regr_sxx(numerical_1, active_months_lag12) * regr_syy(numerical_1, active_months_lag12)) END FROM m
UNION ALL
SELECT 'numerical_2', 'merchant_group_id', CASE WHEN regr_sxx(numerical_2, merchant_group_id) > 0 AND regr_syy(numerical_2, merchant_group_id) > 0 THEN regr_sxy(numerical_2, merchant_group_id) / sqrt(regr_sxx(numerical_2, merchant_group_id) * regr_syy(numerical_2, merchant_group_id)) END FROM m
UNION ALL
SELECT 'numerical_2', 'city_id', CASE WHEN regr_sxx(numerical_2, city_id) > 0 AND regr_syy(numerical_2, city_id) > 0 THEN regr_sxy(numerical_2, city_id) / sqrt(regr_sxx(numerical_2, city_id) * regr_syy(numerical_2, city_id)) END FROM m
UNION ALL
SELECT 'numerical_2', 'state_id', CASE WHEN regr_sxx(numerical_2, state_id) > 0 AND regr_syy(numerical_2, state_id) > 0 THEN regr_sxy(numerical_2, state_id) / sqrt(regr_sxx(numerical_2, state_id) * regr_syy(numerical_2, state_id)) END FROM m
UNION ALL
SELECT 'numerical_2', 'numerical_1', CASE WHEN regr_sxx(numerical_2, numerical_1) > 0 AND regr_syy(numerical_2, numerical_1) > 0 THEN regr_sxy(numerical_2, numerical_1) / sqrt(regr_sxx(numerical_2, numerical_1) * regr_syy(numerical_2, numerical_1)) END FROM m
UNION ALL
SELECT 'numerical_2' AS column_a, 'numerical_2' AS column_b, CASE WHEN regr_sxx(numerical_2, numerical_2) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'numerical_2', 'avg_sales_lag3', CASE WHEN regr_sxx(numerical_2, avg_sales_lag3) > 0 AND regr_syy(numerical_2, avg_sales_lag3) > 0 THEN regr_sxy(numerical_2, avg_sales_lag3) / sqrt(regr_sxx(numerical_2, avg_sales_lag3) * regr_syy(numerical_2, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'numerical_2', 'avg_purchases_lag3', CASE WHEN regr_sxx(numerical_2, avg_purchases_lag3) > 0 AND regr_syy(numerical_2, avg_purchases_lag3) > 0 THEN regr_sxy(numerical_2, avg_purchases_lag3) / sqrt(regr_sxx(numerical_2, avg_purchases_lag3) * regr_syy(numerical_2, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'numerical_2', 'active_months_lag12', CASE WHEN regr_sxx(numerical_2, active_months_lag12) > 0 AND regr_syy(numerical_2, active_months_lag12) > 0 THEN regr_sxy(numerical_2, active_months_lag12) / sqrt(regr_sxx(numerical_2, active_months_lag12) * regr_syy(numerical_2, active_months_lag12)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'merchant_group_id', CASE WHEN regr_sxx(avg_sales_lag3, merchant_group_id) > 0 AND regr_syy(avg_sales_lag3, merchant_group_id) > 0 THEN regr_sxy(avg_sales_lag3, merchant_group_id) / sqrt(regr_sxx(avg_sales_lag3, merchant_group_id) * regr_syy(avg_sales_lag3, merchant_group_id)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'city_id', CASE WHEN regr_sxx(avg_sales_lag3, city_id) > 0 AND regr_syy(avg_sales_lag3, city_id) > 0 THEN regr_sxy(avg_sales_lag3, city_id) / sqrt(regr_sxx(avg_sales_lag3, city_id) * regr_syy(avg_sales_lag3, city_id)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'state_id', CASE WHEN regr_sxx(avg_sales_lag3, state_id) > 0 AND regr_syy(avg_sales_lag3, state_id) > 0 THEN regr_sxy(avg_sales_lag3, state_id) / sqrt(regr_sxx(avg_sales_lag3, state_id) * regr_syy(avg_sales_lag3, state_id)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'numerical_1', CASE WHEN regr_sxx(avg_sales_lag3, numerical_1) > 0 AND regr_syy(avg_sales_lag3, numerical_1) > 0 THEN regr_sxy(avg_sales_lag3, numerical_1) / sqrt(regr_sxx(avg_sales_lag3, numerical_1) * regr_syy(avg_sales_lag3, numerical_1)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'numerical_2', CASE WHEN regr_sxx(avg_sales_lag3, numerical_2) > 0 AND regr_syy(avg_sales_lag3, numerical_2) > 0 THEN regr_sxy(avg_sales_lag3, numerical_2) / sqrt(regr_sxx(avg_sales_lag3, numerical_2) * regr_syy(avg_sales_lag3, numerical_2)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3' AS column_a, 'avg_sales_lag3' AS column_b, CASE WHEN regr_sxx(avg_sales_lag3, avg_sales_lag3) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'avg_purchases_lag3', CASE WHEN regr_sxx(avg_sales_lag3, avg_purchases_lag3) > 0 AND regr_syy(avg_sales_lag3, avg_purchases_lag3) > 0 THEN regr_sxy(avg_sales_lag3, avg_purchases_lag3) / sqrt(regr_sxx(avg_sales_lag3, avg_purchases_lag3) * regr_syy(avg_sales_lag3, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'avg_sales_lag3', 'active_months_lag12', CASE WHEN regr_sxx(avg_sales_lag3, active_months_lag12) > 0 AND regr_syy(avg_sales_lag3, active_months_lag12) > 0 THEN regr_sxy(avg_sales_lag3, active_months_lag12) / sqrt(regr_sxx(avg_sales_lag3, active_months_lag12) * regr_syy(avg_sales_lag3, active_months_lag12)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'merchant_group_id', CASE WHEN regr_sxx(avg_purchases_lag3, merchant_group_id) > 0 AND regr_syy(avg_purchases_lag3, merchant_group_id) > 0 THEN regr_sxy(avg_purchases_lag3, merchant_group_id) / sqrt(regr_sxx(avg_purchases_lag3, merchant_group_id) * regr_syy(avg_purchases_lag3, merchant_group_id)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'city_id', CASE WHEN regr_sxx(avg_purchases_lag3, city_id) > 0 AND regr_syy(avg_purchases_lag3, city_id) > 0 THEN regr_sxy(avg_purchases_lag3, city_id) / sqrt(regr_sxx(avg_purchases_lag3, city_id) * regr_syy(avg_purchases_lag3, city_id)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'state_id', CASE WHEN regr_sxx(avg_purchases_lag3, state_id) > 0 AND regr_syy(avg_purchases_lag3, state_id) > 0 THEN regr_sxy(avg_purchases_lag3, state_id) / sqrt(regr_sxx(avg_purchases_lag3, state_id) * regr_syy(avg_purchases_lag3, state_id)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'numerical_1', CASE WHEN regr_sxx(avg_purchases_lag3, numerical_1) > 0 AND regr_syy(avg_purchases_lag3, numerical_1) > 0 THEN regr_sxy(avg_purchases_lag3, numerical_1) / sqrt(regr_sxx(avg_purchases_lag3, numerical_1) * regr_syy(avg_purchases_lag3, numerical_1)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'numerical_2', CASE WHEN regr_sxx(avg_purchases_lag3, numerical_2) > 0 AND regr_syy(avg_purchases_lag3, numerical_2) > 0 THEN regr_sxy(avg_purchases_lag3, numerical_2) / sqrt(regr_sxx(avg_purchases_lag3, numerical_2) * regr_syy(avg_purchases_lag3, numerical_2)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'avg_sales_lag3', CASE WHEN regr_sxx(avg_purchases_lag3, avg_sales_lag3) > 0 AND regr_syy(avg_purchases_lag3, avg_sales_lag3) > 0 THEN regr_sxy(avg_purchases_lag3, avg_sales_lag3) / sqrt(regr_sxx(avg_purchases_lag3, avg_sales_lag3) * regr_syy(avg_purchases_lag3, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'avg_purchases_lag3' AS column_a, 'avg_purchases_lag3' AS column_b, CASE WHEN regr_sxx(avg_purchases_lag3, avg_purchases_lag3) > 0 THEN 1.0 END AS corr FROM m
UNION ALL
SELECT 'avg_purchases_lag3', 'active_months_lag12', CASE WHEN regr_sxx(avg_purchases_lag3, active_months_lag12) > 0 AND regr_syy(avg_purchases_lag3, active_months_lag12) > 0 THEN regr_sxy(avg_purchases_lag3, active_months_lag12) / sqrt(regr_sxx(avg_purchases_lag3, active_months_lag12) * regr_syy(avg_purchases_lag3, active_months_lag12)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'merchant_group_id', CASE WHEN regr_sxx(active_months_lag12, merchant_group_id) > 0 AND regr_syy(active_months_lag12, merchant_group_id) > 0 THEN regr_sxy(active_months_lag12, merchant_group_id) / sqrt(regr_sxx(active_months_lag12, merchant_group_id) * regr_syy(active_months_lag12, merchant_group_id)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'city_id', CASE WHEN regr_sxx(active_months_lag12, city_id) > 0 AND regr_syy(active_months_lag12, city_id) > 0 THEN regr_sxy(active_months_lag12, city_id) / sqrt(regr_sxx(active_months_lag12, city_id) * regr_syy(active_months_lag12, city_id)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'state_id', CASE WHEN regr_sxx(active_months_lag12, state_id) > 0 AND regr_syy(active_months_lag12, state_id) > 0 THEN regr_sxy(active_months_lag12, state_id) / sqrt(regr_sxx(active_months_lag12, state_id) * regr_syy(active_months_lag12, state_id)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'numerical_1', CASE WHEN regr_sxx(active_months_lag12, numerical_1) > 0 AND regr_syy(active_months_lag12, numerical_1) > 0 THEN regr_sxy(active_months_lag12, numerical_1) / sqrt(regr_sxx(active_months_lag12, numerical_1) * regr_syy(active_months_lag12, numerical_1)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'numerical_2', CASE WHEN regr_sxx(active_months_lag12, numerical_2) > 0 AND regr_syy(active_months_lag12, numerical_2) > 0 THEN regr_sxy(active_months_lag12, numerical_2) / sqrt(regr_sxx(active_months_lag12, numerical_2) * regr_syy(active_months_lag12, numerical_2)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'avg_sales_lag3', CASE WHEN regr_sxx(active_months_lag12, avg_sales_lag3) > 0 AND regr_syy(active_months_lag12, avg_sales_lag3) > 0 THEN regr_sxy(active_months_lag12, avg_sales_lag3) / sqrt(regr_sxx(active_months_lag12, avg_sales_lag3) * regr_syy(active_months_lag12, avg_sales_lag3)) END FROM m
UNION ALL
SELECT 'active_months_lag12', 'avg_purchases_lag3', CASE WHEN regr_sxx(active_months_lag12, avg_purchases_lag3) > 0 AND regr_syy(active_months_lag12, avg_purchases_lag3) > 0 THEN regr_sxy(active_months_lag12, avg_purchases_lag3) / sqrt(regr_sxx(active_months_lag12, avg_purchases_lag3) * regr_syy(active_months_lag12, avg_purchases_lag3)) END FROM m
UNION ALL
SELECT 'active_months_lag12' AS column_a, 'active_months_lag12' AS column_b, CASE WHEN regr_sxx(active_months_lag12, active_months_lag12) > 0 THEN 1.0 END AS corr FROM m
