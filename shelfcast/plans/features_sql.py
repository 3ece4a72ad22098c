"""DuckDB SQL reference queries for the feature engineering jobs.

The column lists expect the enclosing query to define `day`, `value` and the `series` window.
"""

from shelfcast.plans.inputs_sql import DAILY_DEMAND, STORE_SALES
from shelfcast.plans.sales_sql import PAIRWISE_CORRELATIONS

CALENDAR_COLUMNS = """
(isodow(day) - 1)::INT AS day_of_week, week(day)::INT AS week_of_year, month(day)::INT AS month,
quarter(day)::INT AS quarter, year(day)::INT AS year, dayofmonth(day)::INT AS day_of_month,
dayofyear(day)::INT AS day_of_year, (isodow(day) > 5)::INT AS is_weekend,
(dayofmonth(day) = 1)::INT AS is_month_start, (dayofmonth(day + 1) = 1)::INT AS is_month_end
"""

LAG_COLUMNS = ", ".join(
    f"lag(value, {k}) OVER series AS lag_{k}" for k in (1, 7, 14, 28, 56)
)

AGGREGATES = {
    "mean": "avg",
    "median": "median",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
ROLLING_COLUMNS = ", ".join(
    f"{aggregate}(value) OVER (series ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    f" AS rolling_{name}_{n}"
    for n in (7, 14, 28, 56)
    for name, aggregate in AGGREGATES.items()
)

# Reduces all preceding rows to [current EMA, weight of that EMA when combined with the next value].
EMA_COLUMNS = ", ".join(f"""
    list_reduce(
        list([value::DOUBLE, 1 - 2 / {span + 1}])
            OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        lambda old, new: CASE
            WHEN old[1] IS NULL THEN new
            WHEN new[1] IS NULL THEN [old[1], old[2] * new[2]]
            ELSE [(old[2] * old[1] + (1 - new[2]) * new[1]) / (old[2] + 1 - new[2]), new[2]] END
    )[1] AS ema_{span}
    """ for span in (7, 14, 28))

HISTORY_COLUMNS = f"{LAG_COLUMNS}, {ROLLING_COLUMNS}, {EMA_COLUMNS}"

STORE_WINDOW = "WINDOW series AS (PARTITION BY store, item_nbr ORDER BY sale_date)"
STORE_ROWS = (
    f"(SELECT *, sale_date AS day, sales AS value FROM ({STORE_SALES})) {STORE_WINDOW}"
)

CALENDAR_FEATURES = (
    f"SELECT store, item_nbr, sale_date, {CALENDAR_COLUMNS} FROM {STORE_ROWS}"
)
LAG_FEATURES = (
    f"SELECT store, item_nbr, sale_date, sales, {LAG_COLUMNS} FROM {STORE_ROWS}"
)
ROLLING_FEATURES = (
    f"SELECT store, item_nbr, sale_date, sales, {ROLLING_COLUMNS} FROM {STORE_ROWS}"
)
EMA_FEATURES = (
    f"SELECT store, item_nbr, sale_date, sales, {EMA_COLUMNS} FROM {STORE_ROWS}"
)

PRODUCT_FEATURES = f"""
SELECT * EXCLUDE (day, value), {CALENDAR_COLUMNS}, {HISTORY_COLUMNS}
FROM (SELECT *, date AS day, daily_demand AS value FROM ({DAILY_DEMAND}))
WINDOW series AS (PARTITION BY stockcode ORDER BY date)
"""

MODEL_MATRIX = f"""
WITH features AS (
    SELECT store, item_nbr, sale_date, sales, {CALENDAR_COLUMNS}, {HISTORY_COLUMNS}
    FROM {STORE_ROWS}
), complete AS (
    SELECT *, dense_rank() OVER (ORDER BY sale_date) AS nth,
           count(DISTINCT sale_date) OVER () AS total
    FROM features
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT store, item_nbr, sale_date,
       CASE WHEN nth <= 7 * total // 10 THEN 'train'
            WHEN nth <= 8 * total // 10 THEN 'validation' ELSE 'test' END AS split,
       * EXCLUDE (store, item_nbr, sale_date, nth, total)
FROM complete
"""

HISTORY_LENGTHS = f"""
WITH features AS ({PRODUCT_FEATURES})
SELECT stockcode, n_rows, coalesce(complete, 0) AS n_complete,
       CASE WHEN n_rows >= 100 THEN 'ok' ELSE 'too_short' END AS seasonal_status,
       CASE WHEN complete >= 100 THEN 'ok' ELSE 'too_short' END AS tree_status,
       CASE WHEN complete >= 130 THEN 2 WHEN complete >= 100 THEN 1 ELSE 0 END AS tree_folds
FROM (SELECT stockcode, count(*) AS n_rows FROM features GROUP BY 1)
LEFT JOIN (
    SELECT stockcode, count(*) AS complete FROM features WHERE COLUMNS(*) IS NOT NULL GROUP BY 1
) USING (stockcode)
"""

FEATURE_CORRELATIONS = f"""
WITH measures AS (
    SELECT COLUMNS(lambda name: name = 'rolling_mean_28'
                   OR NOT regexp_full_match(name, 'date|stockcode|ema_.*|rolling_.*_(28|56)'))
    FROM ({PRODUCT_FEATURES})
)
SELECT * FROM ({PAIRWISE_CORRELATIONS})
"""
