"""DuckDB SQL for inventory planning, computed over a dense product-by-day grid."""

from shelfcast.plans.inputs_sql import DAILY_DEMAND

STOCK_PLAN = f"""
WITH daily AS ({DAILY_DEMAND}), calendar AS (
    SELECT stockcode,
           min(date) + unnest(range((SELECT max(date) FROM daily) - min(date) + 1))::INT AS date
    FROM daily
    GROUP BY stockcode
), weeks AS (
    SELECT stockcode, date, coalesce(daily_demand, 0) AS units,
           row_number() OVER (PARTITION BY stockcode ORDER BY date) AS nth,
           sum(units) OVER (PARTITION BY stockcode ORDER BY date ROWS 6 PRECEDING)::BIGINT AS week
    FROM calendar LEFT JOIN daily USING (stockcode, date)
), products AS (
    SELECT stockcode, count(*) AS n_days, count(*) FILTER (units = 0) AS zero_days,
           count(*) FILTER (nth >= 14) AS n, 4 * n // 5 AS n_early,
           list(error ORDER BY date) FILTER (nth >= 14) AS errors, arg_max(week, date) AS last_week
    FROM (
        SELECT *, week - lag(week, 7) OVER (PARTITION BY stockcode ORDER BY date) AS error
        FROM weeks
    )
    GROUP BY stockcode
), plans AS (
    SELECT stockcode, greatest(list_sort(errors)[(19 * n + 19) // 20], 0) AS safety_stock,
           greatest(list_sort(errors[:n_early])[(19 * n_early + 19) // 20], 0) AS tried,
           last_week AS lead_demand, errors[n_early + 1:] AS late
    FROM products
    WHERE n >= 2
)
SELECT stockcode, n_days, zero_days, n, safety_stock, lead_demand,
       lead_demand + safety_stock AS reorder_point,
       len(list_filter(late, lambda error: error <= tried)) / len(late) AS achieved_service
FROM products LEFT JOIN plans USING (stockcode)
"""

# Final level after exponential smoothing; `{0}` is the name of a column holding a list of doubles.
EXP_SMOOTHING_TEMPLATE = (
    "list_reduce({0}, lambda level, value: level + (value - level) / 10, list_avg({0}))"
)

DEMAND_RATES = f"""
WITH daily AS ({DAILY_DEMAND}), trading_days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS nth, count(*) OVER () - nth < 30 AS held_out
    FROM (SELECT DISTINCT date FROM daily)
), days AS (
    SELECT stockcode, nth, held_out, coalesce(daily_demand, 0)::DOUBLE AS units,
           nth - lag(nth) OVER (PARTITION BY stockcode, units > 0 ORDER BY nth) AS distance
    FROM (SELECT stockcode, min(date) AS first_sale FROM daily WHERE daily_demand > 0 GROUP BY ALL)
    JOIN trading_days ON date >= first_sale
    LEFT JOIN daily USING (stockcode, date)
), lists AS (
    SELECT stockcode, is_trial, count(*) AS n_days,
           list(units ORDER BY nth) FILTER (units > 0) AS sizes,
           list(distance::DOUBLE ORDER BY nth) FILTER (units > 0 AND distance > 0) AS distances,
           list((units > 0)::DOUBLE ORDER BY nth) AS indicators
    FROM (SELECT *, unnest([false, true]) AS is_trial FROM days)
    WHERE NOT (is_trial AND held_out)
    GROUP BY ALL
), rates AS (
    SELECT stockcode, is_trial, unnest(['croston', 'tsb']) AS model,
           {EXP_SMOOTHING_TEMPLATE.format("sizes")} AS size,
           unnest([1 / coalesce({EXP_SMOOTHING_TEMPLATE.format("distances")}, n_days),
                   {EXP_SMOOTHING_TEMPLATE.format("indicators")}]) AS probability
    FROM lists
), errors AS (
    SELECT stockcode, model, avg(abs(units - size * probability)) AS mae,
           sqrt(avg((units - size * probability) ^ 2)) AS rmse
    FROM rates JOIN days USING (stockcode)
    WHERE is_trial AND held_out
    GROUP BY ALL
)
SELECT stockcode, model, size, probability, size * probability AS forecast, mae, rmse
FROM rates LEFT JOIN errors USING (stockcode, model)
WHERE NOT is_trial
"""
