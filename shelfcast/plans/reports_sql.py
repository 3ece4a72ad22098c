"""DuckDB SQL for the metrics returned by the report jobs."""

from shelfcast.plans import sales_sql as sales
from shelfcast.plans.baseline_sql import BEST_SELLER_PREDICTIONS
from shelfcast.plans.inputs_sql import CLEAN_LINES, DAILY_DEMAND

REPORT_METRICS = f"""
SELECT 'daily_sales_trend' AS report, date::VARCHAR AS item, total_demand::DOUBLE AS value
FROM ({sales.DAILY_TOTALS})
UNION ALL
SELECT 'sales_distribution', bin::VARCHAR, n
FROM ({sales.CLIPPED_HISTOGRAMS}) WHERE measure = 'total_demand'
UNION ALL
SELECT 'sales_box', unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high']),
       unnest([q1, median, q3, whisker_low, whisker_high])
FROM ({sales.BOX_PLOT_STATS}) WHERE measure = 'total_demand'
UNION ALL SELECT 'weekly_seasonality', label, avg_demand FROM ({sales.WEEKDAY_PROFILE})
UNION ALL SELECT 'monthly_seasonality', label, avg_demand FROM ({sales.MONTH_PROFILE})
UNION ALL SELECT 'top_skus', stockcode, total_demand FROM ({sales.TOP_SKUS})
UNION ALL SELECT 'country_distribution', country, total_quantity FROM ({sales.TOP_COUNTRIES})
UNION ALL SELECT 'naive_actual_vs_forecast', date::VARCHAR, y - p FROM ({BEST_SELLER_PREDICTIONS})
"""

SUMMARY_METRICS = f"""
WITH best_sku AS (SELECT * FROM ({sales.TOP_SKUS}) WHERE rank = 1),
     best_country AS (SELECT * FROM ({sales.TOP_COUNTRIES}) WHERE rank = 1)
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_LINES})) AS clean_rows,
       count(*) AS panel_rows, count(DISTINCT stockcode) AS n_skus,
       min(date) AS first_date, max(date) AS last_date,
       sum(daily_demand) / count(DISTINCT date) AS avg_daily_demand,
       (SELECT stockcode FROM best_sku) AS top_sku,
       (SELECT total_demand FROM best_sku) AS top_sku_demand,
       (SELECT country FROM best_country) AS top_country,
       (SELECT total_quantity FROM best_country) AS top_country_quantity
FROM ({DAILY_DEMAND})
"""
