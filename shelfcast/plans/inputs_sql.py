"""DuckDB SQL for the shared input views and the error metrics."""

RAW_LINES = (
    "SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM invoice_lines"
)

# These two fragments expect the enclosing query to define `distinct_lines` and `clean_lines`.
CLEANING_SELECT = """
SELECT invoice, stockcode, coalesce(description, 'unknown') AS description,
       coalesce(quantity, 0) AS quantity, invoicedate, coalesce(price, 0) AS price,
       coalesce(customer_id, 'unknown') AS customer_id, country
FROM distinct_lines
WHERE starts_with(invoice, 'C') IS NOT TRUE
  AND (quantity <= 0) IS NOT TRUE
  AND (price <= 0) IS NOT TRUE
"""
DAILY_ROLLUP_SELECT = """
SELECT invoicedate::DATE AS date, stockcode, sum(quantity)::BIGINT AS daily_demand,
       sum(quantity * price) AS revenue, count(DISTINCT invoice) AS num_transactions,
       avg(price) AS avg_price
FROM clean_lines
WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL
GROUP BY ALL
"""

CLEAN_LINES = (
    f"WITH distinct_lines AS (SELECT DISTINCT * FROM ({RAW_LINES})) {CLEANING_SELECT}"
)
DAILY_DEMAND = f"WITH clean_lines AS ({CLEAN_LINES}) {DAILY_ROLLUP_SELECT}"

STORE_SALES = "SELECT DISTINCT store, item_nbr, sale_date, sales FROM store_days"
OBSERVED_SALES = f"{STORE_SALES} WHERE sales IS NOT NULL"

# Aggregates over the doubles `y` (actual) and `p` (prediction), both null on excluded rows.
ERROR_METRIC_COLUMNS = """
count(y) AS n,
avg(abs(y - p)) AS mae,
sqrt(avg((y - p) * (y - p))) AS rmse,
CASE WHEN count(y) > 0 THEN coalesce(100 * avg(abs(y - p) / nullif(abs(y), 0)), 0) END AS mape,
CASE WHEN count(y) > 0
     THEN coalesce(100 * avg(2 * abs(y - p) / nullif(abs(y) + abs(p), 0)), 0) END AS smape,
CASE WHEN count(y) > 0 THEN coalesce(100 * sum(abs(y - p)) / nullif(sum(abs(y)), 0), 0) END AS wape,
avg(p - y) AS bias,
CASE WHEN count(y) > 0
     THEN greatest(0, 100 - coalesce(100 * avg(abs(y - p) / nullif(abs(y), 0)), 0))
     END AS forecast_accuracy
"""
