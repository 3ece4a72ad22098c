"""DuckDB SQL that fully recomputes the expected contents of the incrementally updated tables."""

from shelfcast.plans.features_sql import HISTORY_COLUMNS, STORE_WINDOW
from shelfcast.plans.ingestion_sql import HISTORY_AND_FEED
from shelfcast.plans.inputs_sql import CLEANING_SELECT, DAILY_ROLLUP_SELECT

MERGED_HISTORY = """
SELECT *
FROM (
    SELECT store, item_nbr, sale_date, sales, 0 AS batch_no FROM store_days
    UNION ALL BY NAME SELECT * FROM store_day_updates
)
QUALIFY row_number() OVER (PARTITION BY store, item_nbr, sale_date ORDER BY batch_no) = 1
"""

UPDATED_DEMAND = f"""
WITH distinct_lines AS (
    SELECT DISTINCT * EXCLUDE (batch_no, received_at) FROM ({HISTORY_AND_FEED})
), clean_lines AS ({CLEANING_SELECT})
{DAILY_ROLLUP_SELECT}
"""

REFRESHED_FEATURES = f"""
SELECT store, item_nbr, sale_date, sales, {HISTORY_COLUMNS}
FROM (SELECT *, sales AS value FROM ({MERGED_HISTORY}))
{STORE_WINDOW}
"""

REISSUED_FORECASTS = f"""
WITH known AS (SELECT * FROM ({MERGED_HISTORY}) WHERE sales IS NOT NULL), seen AS (
    SELECT store, item_nbr, issue, sale_date, sales
    FROM known JOIN (SELECT DISTINCT store, item_nbr, batch_no AS issue FROM known)
    USING (store, item_nbr)
    WHERE batch_no <= issue
), future AS (
    SELECT store, item_nbr, issue, avg(sales) AS mean,
           max(sale_date) + unnest(range(1, 31))::INT - 7 AS sale_date
    FROM seen
    GROUP BY store, item_nbr, issue
)
SELECT store, item_nbr, future.sale_date + 7 AS date, coalesce(sales, mean) AS forecast,
       issue AS batch_no
FROM future ASOF LEFT JOIN seen USING (store, item_nbr, issue, sale_date)
QUALIFY issue = max(issue) OVER (PARTITION BY store, item_nbr, future.sale_date)
"""

DELIVERY_BASELINE_ERRORS = f"""
WITH known AS (SELECT * FROM ({MERGED_HISTORY}) WHERE sales IS NOT NULL), earlier AS (
    SELECT store, item_nbr, delivery AS batch_no, sale_date, sales AS looked_up
    FROM known JOIN (SELECT DISTINCT store, item_nbr, batch_no AS delivery FROM known)
    USING (store, item_nbr)
    WHERE known.batch_no < delivery
), levels AS (
    SELECT store, item_nbr, batch_no, count(*) AS n_earlier, avg(looked_up) AS mean
    FROM earlier
    GROUP BY ALL
)
SELECT store, item_nbr, batch_no, count(*) AS n_new, n_new + coalesce(max(n_earlier), 0) AS n_rows,
       avg(abs(sales - coalesce(looked_up, mean))) FILTER (n_earlier >= 100) AS naive_mae
FROM (SELECT * REPLACE (sale_date - 7 AS sale_date) FROM known)
ASOF LEFT JOIN earlier USING (store, item_nbr, batch_no, sale_date)
LEFT JOIN levels USING (store, item_nbr, batch_no)
GROUP BY store, item_nbr, batch_no
"""
