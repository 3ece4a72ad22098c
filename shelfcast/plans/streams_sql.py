"""DuckDB reference queries for the streaming output tables after all input is processed."""

from shelfcast.plans.evaluation_sql import LATEST_FORECASTS
from shelfcast.plans.features_sql import HISTORY_COLUMNS, STORE_WINDOW
from shelfcast.plans.ingestion_sql import TYPED_COLUMNS, TYPED_FEED
from shelfcast.plans.inputs_sql import (
    CLEANING_SELECT,
    ERROR_METRIC_COLUMNS,
    OBSERVED_SALES,
    STORE_SALES,
)
from shelfcast.plans.quality_sql import VIOLATION_COUNTS

CLEAN_FEED = f"""
WITH delivered AS (
    SELECT DISTINCT invoice, stockcode, description, quantity, invoicedate,
           if(isnan(price), NULL, price) AS price,
           if(isnan(customer_id), NULL, customer_id) AS customer_id, country
    FROM line_feed
), distinct_lines AS (SELECT * REPLACE ({TYPED_COLUMNS}) FROM delivered)
{CLEANING_SELECT}
"""

FEED_QUALITY = f"""
SELECT received_at::DATE AS received_on, count(*) AS n_rows, {VIOLATION_COUNTS},
       count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (received_at > invoicedate + INTERVAL 24 HOUR) AS late_rows
FROM ({TYPED_FEED})
GROUP BY 1
"""

NEXT_FEATURES = f"""
WITH days AS ({STORE_SALES}), extended AS (
    SELECT store, item_nbr, sale_date, sales AS value FROM days
    UNION ALL BY NAME
    SELECT store, item_nbr, count(*) AS n_days, max(sale_date) AS last_date,
           max(sale_date) + 1 AS sale_date
    FROM days
    GROUP BY store, item_nbr
)
SELECT store, item_nbr, n_days, last_date, {HISTORY_COLUMNS}
FROM extended
{STORE_WINDOW}
QUALIFY n_days IS NOT NULL
"""

WEEKLY_ERRORS = f"""
SELECT model, date_trunc('week', sale_date)::DATE AS week_start, {ERROR_METRIC_COLUMNS}
FROM (SELECT *, sales::DOUBLE AS y FROM ({OBSERVED_SALES}))
JOIN (SELECT *, forecast_date AS sale_date, forecast AS p FROM ({LATEST_FORECASTS}))
USING (store, item_nbr, sale_date)
WHERE p IS NOT NULL
GROUP BY 1, 2
"""
