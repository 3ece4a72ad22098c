"""DuckDB SQL reference queries for forecast evaluation and diagnostics."""

from shelfcast.plans.inputs_sql import ERROR_METRIC_COLUMNS, OBSERVED_SALES, STORE_SALES
from shelfcast.plans.sales_sql import HISTOGRAM_BINS

PAIRS = """
SELECT *, CASE WHEN NOT isnan(y_true + y_pred) THEN y_true END AS y,
       CASE WHEN NOT isnan(y_true + y_pred) THEN y_pred END AS p
FROM scored_pairs
"""

OVERALL_METRICS = f"SELECT {ERROR_METRIC_COLUMNS} FROM ({PAIRS})"

MODEL_METRICS = f"SELECT model, {ERROR_METRIC_COLUMNS} FROM ({PAIRS}) GROUP BY model"

SERIES_METRICS = f"SELECT model, store, item_nbr, {ERROR_METRIC_COLUMNS} FROM ({PAIRS}) GROUP BY 1, 2, 3"

CUSTOM_METRICS = f"""
SELECT model, fold, unnest(['mae', 'max_error', 'pinball_90', 'unlisted']) AS metric,
       unnest([avg(abs(y - p)), max(abs(y - p)), avg(greatest(0.9 * (y - p), 0.1 * (p - y))), NULL])
           AS value
FROM ({PAIRS})
GROUP BY model, fold
"""

BEST_MODELS = f"""
SELECT store, item_nbr, len(ranked)::INT AS n_models,
       ranked[1].model AS best_model, ranked[1].mae AS best_mae,
       ranked[2].model AS runner_up, ranked[2].mae AS runner_up_mae
FROM (
    SELECT store, item_nbr, list(struct_pack(model, mae) ORDER BY round(mae, 6), model) AS ranked
    FROM ({SERIES_METRICS})
    WHERE n > 0
    GROUP BY ALL
)
"""

ERROR_REDUCTION = f"""
SELECT model, count(y - baseline) AS n, avg(abs(y - p)) FILTER (baseline IS NOT NULL) AS mae,
       avg(abs(y - baseline)) AS naive_mae, 100 * (1 - mae / nullif(naive_mae, 0)) AS reduction_pct
FROM ({PAIRS})
ASOF LEFT JOIN (
    SELECT store, item_nbr, sale_date + 7 AS sale_date, sales AS baseline FROM ({OBSERVED_SALES})
) USING (store, item_nbr, sale_date)
GROUP BY model
"""

RESIDUAL_SEQUENCE = f"""
SELECT * EXCLUDE (y, p), y - p AS residual,
       row_number() OVER (PARTITION BY model, store, item_nbr ORDER BY fold, sale_date) - 1
           AS position,
       max(greatest(y, p)) OVER (PARTITION BY model) AS axis_max
FROM ({PAIRS})
WHERE y IS NOT NULL
"""

ERROR_HISTOGRAMS = f"""
WITH charted AS (SELECT model AS chart, y - p AS value FROM ({PAIRS}) WHERE y IS NOT NULL)
SELECT * RENAME (chart AS model) FROM ({HISTOGRAM_BINS})
"""

LATEST_FORECASTS = """
SELECT model, store, item_nbr, forecast_date, issued_on,
       if(isnan(forecast), NULL, forecast) AS forecast,
       if(isnan(forecast_lower), NULL, forecast_lower) AS forecast_lower,
       if(isnan(forecast_upper), NULL, forecast_upper) AS forecast_upper
FROM issued_forecasts
QUALIFY row_number()
    OVER (PARTITION BY model, store, item_nbr, forecast_date ORDER BY issued_on DESC) = 1
"""

ALIGNED_FORECASTS = f"""
SELECT store, item_nbr, sale_date, sales AS actual,
       max(forecast) FILTER (model = 'planner') AS planner,
       max(forecast) FILTER (model = 'legacy') AS legacy,
       max(forecast) FILTER (model = 'challenger') AS challenger,
       max(forecast) FILTER (model = 'pilot') AS pilot
FROM ({STORE_SALES})
LEFT JOIN (SELECT *, forecast_date AS sale_date FROM ({LATEST_FORECASTS}))
USING (store, item_nbr, sale_date)
WHERE sale_date >= (SELECT min(forecast_date) FROM issued_forecasts)
  AND sale_date <= (SELECT max(forecast_date) FROM issued_forecasts)
GROUP BY ALL
"""

INTERVAL_COVERAGE = f"""
SELECT model, store, item_nbr, forecast_date, issued_on, forecast,
       CASE WHEN has_band THEN forecast_lower END AS forecast_lower,
       CASE WHEN has_band THEN forecast_upper END AS forecast_upper, sales AS actual,
       CASE WHEN has_band THEN sales BETWEEN forecast_lower AND forecast_upper END AS covered
FROM (SELECT *, forecast_lower + forecast_upper IS NOT NULL AS has_band FROM ({LATEST_FORECASTS}))
LEFT JOIN (SELECT *, sale_date AS forecast_date FROM ({STORE_SALES}))
USING (store, item_nbr, forecast_date)
"""
