"""DuckDB SQL reference queries for the baseline forecasts and their backtests."""

from shelfcast.plans.inputs_sql import DAILY_DEMAND, ERROR_METRIC_COLUMNS, STORE_SALES
from shelfcast.plans.maintenance_sql import MERGED_HISTORY
from shelfcast.plans.sales_sql import TOP_SERIES

CARRY_FORWARD_FORECAST = f"""
SELECT stockcode, unnest(range(1, 31))::INT AS horizon, date AS last_date,
       daily_demand::DOUBLE AS prediction, revenue AS revenue_prediction
FROM (SELECT * FROM ({DAILY_DEMAND}) QUALIFY date = max(date) OVER (PARTITION BY stockcode))
"""

PRIOR_YEAR_SALES = f"""
WITH days AS ({STORE_SALES})
SELECT days.*, past.sale_date AS matched_date,
       CASE WHEN past.sale_date IS NOT NULL THEN past.sales
            ELSE avg(days.sales) OVER (PARTITION BY days.store, days.item_nbr) END AS prior_sales
FROM days ASOF LEFT JOIN days AS past
ON days.store = past.store AND days.item_nbr = past.item_nbr
   AND days.sale_date - 365 >= past.sale_date
"""

WEEKLY_FORECAST = f"""
WITH daily AS ({DAILY_DEMAND}), future AS (
    SELECT stockcode, max(date) + unnest(range(1, 31))::INT AS date, avg(daily_demand) AS mean
    FROM daily
    GROUP BY stockcode
)
SELECT future.stockcode, future.date, coalesce(daily_demand, mean) AS forecast,
       'naive_seasonal' AS model
FROM future ASOF LEFT JOIN daily
ON future.stockcode = daily.stockcode AND future.date - 7 >= daily.date
"""

SCORED_DELIVERIES = f"""
WITH asked AS (
    SELECT store, item_nbr, sale_date, first(sales ORDER BY batch_no) AS actual,
           unnest(['merged', 'history']) AS source
    FROM store_day_updates
    GROUP BY store, item_nbr, sale_date
), known AS (
    SELECT 'merged' AS source, store, item_nbr, sale_date + 7 AS sale_date, sales
    FROM ({MERGED_HISTORY})
    UNION ALL SELECT 'history', store, item_nbr, sale_date + 7, sales FROM ({STORE_SALES})
), answered AS (
    SELECT asked.*, CASE WHEN known.sale_date IS NULL THEN mean ELSE sales END AS answer
    FROM asked
    ASOF LEFT JOIN known USING (source, store, item_nbr, sale_date)
    LEFT JOIN (SELECT source, store, item_nbr, avg(sales) AS mean FROM known GROUP BY ALL)
    USING (source, store, item_nbr)
)
SELECT store, item_nbr, sale_date, actual,
       max(answer) FILTER (source = 'merged') AS prediction,
       max(answer) FILTER (source = 'history') AS history_prediction
FROM answered
GROUP BY ALL
"""

# Predictions for the test rows of three folds per series. The enclosing query defines `daily`.
WEEKLY_PREDICTIONS = """
SELECT tested.stockcode, tested.date, fold, tested.daily_demand::DOUBLE AS y,
       daily.daily_demand::DOUBLE AS p
FROM (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY date) AS nth,
           unnest(range(3)) AS fold
    FROM daily
) AS tested
ASOF JOIN daily ON tested.stockcode = daily.stockcode AND tested.date - 7 >= daily.date
WHERE nth - 90 - 30 * fold BETWEEN 1 AND 14
"""

PRODUCT_ACCURACY = f"""
WITH daily AS ({DAILY_DEMAND})
SELECT stockcode, count(DISTINCT fold)::INT AS n_folds, {ERROR_METRIC_COLUMNS}
FROM ({WEEKLY_PREDICTIONS})
GROUP BY stockcode
"""

BEST_SELLER_PREDICTIONS = f"""
WITH daily AS (
    SELECT 'all' AS stockcode, date, sum(daily_demand) AS daily_demand
    FROM ({TOP_SERIES})
    GROUP BY date
)
{WEEKLY_PREDICTIONS}
"""

BEST_SELLER_ACCURACY = f"""
SELECT 'naive_seasonal' AS model, {ERROR_METRIC_COLUMNS} FROM ({BEST_SELLER_PREDICTIONS})
"""
