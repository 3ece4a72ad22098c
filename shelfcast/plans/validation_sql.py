"""DuckDB reference queries for walk-forward folds and the example models and feature steps."""

from shelfcast.plans.inputs_sql import (
    DAILY_DEMAND,
    ERROR_METRIC_COLUMNS,
    OBSERVED_SALES,
)

STORE_SPLIT = f"""
SELECT store, item_nbr, fold::INT AS fold, sale_date, nth <= 365 + 30 * fold AS is_train, sales
FROM (
    SELECT *, row_number() OVER (PARTITION BY store, item_nbr ORDER BY sale_date) AS nth,
           count(*) OVER (PARTITION BY store, item_nbr) AS total, unnest(range(5)) AS fold
    FROM ({OBSERVED_SALES})
)
WHERE 365 + 30 * fold < total AND nth <= 395 + 30 * fold
"""

STORE_FOLDS = f"""
SELECT store, item_nbr, fold,
       min(sale_date) AS train_start, max(sale_date) FILTER (is_train) AS train_end,
       min(sale_date) FILTER (NOT is_train) AS test_start, max(sale_date) AS test_end,
       count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test
FROM ({STORE_SPLIT})
GROUP BY ALL
"""

FOLD_ACCURACY = f"""
SELECT * EXCLUDE (n_train, n_test)
FROM ({STORE_FOLDS})
JOIN (
    SELECT store, item_nbr, fold, {ERROR_METRIC_COLUMNS}
    FROM (SELECT *, sales::DOUBLE AS y FROM ({STORE_SPLIT}) WHERE NOT is_train)
    ASOF JOIN (
        SELECT store, item_nbr, sale_date + 7 AS sale_date, sales::DOUBLE AS p
        FROM ({OBSERVED_SALES})
    ) USING (store, item_nbr, sale_date)
    GROUP BY store, item_nbr, fold
) USING (store, item_nbr, fold)
"""

PRODUCT_SPLIT = f"""
SELECT fold::INT AS fold, CASE WHEN nth <= 90 + 30 * fold THEN 'train' ELSE 'test' END AS role,
       date, stockcode, daily_demand
FROM (
    SELECT *, dense_rank() OVER (ORDER BY date) AS nth, count(DISTINCT date) OVER () AS total,
           unnest(range(3)) AS fold
    FROM ({DAILY_DEMAND})
)
WHERE 90 + 30 * fold < total AND nth <= 104 + 30 * fold
"""

FOLD_SEGMENTS = f"""
SELECT fold, role, 'Fold ' || (fold + 1) AS label,
       (CASE role WHEN 'train' THEN 0 ELSE 90 + 30 * fold END)::BIGINT AS start_offset,
       count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_rows, count(DISTINCT stockcode) AS n_skus
FROM ({PRODUCT_SPLIT})
GROUP BY fold, role
"""

TRAINING_MEANS = f"""
SELECT unnest(['train_mean', 'weekday_mean']) AS model, store, item_nbr, fold, sale_date,
       sales AS actual, unnest([overall, by_weekday]) AS prediction
FROM (
    SELECT *,
           avg(sales) FILTER (is_train) OVER (PARTITION BY store, item_nbr, fold) AS overall,
           avg(sales) FILTER (is_train)
               OVER (PARTITION BY store, item_nbr, fold, isodow(sale_date)) AS by_weekday
    FROM ({STORE_SPLIT})
)
WHERE NOT is_train
"""

FOLD_FEATURES = f"""
SELECT *, lag(sales) OVER (side ORDER BY sale_date) AS lag_1, avg(sales) OVER side AS side_mean
FROM ({STORE_SPLIT})
WINDOW side AS (PARTITION BY store, item_nbr, fold, is_train)
"""

LAG_REGRESSION_ACCURACY = f"""
WITH usable AS (SELECT * FROM ({FOLD_FEATURES}) WHERE lag_1 IS NOT NULL),
lines AS (
    SELECT store, item_nbr, fold, count(*) AS n_fitted, avg(sales) AS level, avg(lag_1) AS centre,
           CASE WHEN min(lag_1) < max(lag_1) THEN regr_slope(sales, lag_1) ELSE 0 END AS slope
    FROM usable WHERE is_train
    GROUP BY ALL
),
pairs AS (
    SELECT *, sales::DOUBLE AS y, level + slope * (lag_1 - centre) AS line,
           CASE WHEN abs(line) <= 1e-9 THEN 0 ELSE line END AS p
    FROM usable JOIN lines USING (store, item_nbr, fold)
    WHERE NOT is_train
)
SELECT * EXCLUDE (n_train, n_test)
FROM ({STORE_FOLDS})
JOIN (
    SELECT store, item_nbr, fold, n_fitted, {ERROR_METRIC_COLUMNS}
    FROM pairs
    GROUP BY store, item_nbr, fold, n_fitted
) USING (store, item_nbr, fold)
"""
