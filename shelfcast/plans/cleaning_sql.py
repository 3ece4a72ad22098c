"""DuckDB SQL reference queries for the cleaning and outlier jobs."""

from shelfcast.plans.inputs_sql import CLEAN_LINES, RAW_LINES, STORE_SALES

DISTINCT_LINES = f"SELECT DISTINCT * FROM ({RAW_LINES})"
NON_CANCELLED_LINES = (
    f"SELECT * FROM ({RAW_LINES}) WHERE (invoice LIKE 'C%') IS NOT TRUE"
)
NON_RETURN_LINES = f"SELECT * FROM ({RAW_LINES}) WHERE (quantity < 0) IS NOT TRUE"
VALID_PRICE_LINES = f"SELECT * FROM ({RAW_LINES}) WHERE (price <= 0) IS NOT TRUE"
VALID_QUANTITY_LINES = f"SELECT * FROM ({RAW_LINES}) WHERE (quantity <= 0) IS NOT TRUE"

FILLED_LINES = f"""
SELECT * REPLACE (
    coalesce(description, 'unknown') AS description, coalesce(quantity, 0) AS quantity,
    coalesce(price, 0) AS price, coalesce(customer_id, 'unknown') AS customer_id
)
FROM ({RAW_LINES})
"""

LINES_WITH_REJECTION_REASON = f"""
SELECT *,
       CASE WHEN row_number() OVER (PARTITION BY invoice, stockcode, description, quantity,
                                    invoicedate, price, customer_id, country) > 1 THEN 'duplicate'
            WHEN starts_with(invoice, 'C') THEN 'cancelled'
            WHEN quantity < 0 THEN 'return'
            WHEN price <= 0 THEN 'invalid_price'
            WHEN quantity = 0 THEN 'invalid_quantity' END AS reason
FROM ({RAW_LINES})
"""

REJECTED_LINES = (
    f"SELECT * FROM ({LINES_WITH_REJECTION_REASON}) WHERE reason IS NOT NULL"
)

CLEANING_AUDIT = f"""
UNPIVOT (
    SELECT count(*) AS "raw",
           count(*) FILTER (reason = 'duplicate') AS "duplicate",
           count(*) FILTER (reason = 'cancelled') AS cancelled,
           count(*) FILTER (reason = 'return') AS "return",
           count(*) FILTER (reason = 'invalid_price') AS invalid_price,
           count(*) FILTER (reason = 'invalid_quantity') AS invalid_quantity,
           count(*) FILTER (reason IS NULL) AS clean,
           count(*) FILTER (reason IS NULL AND description IS NULL) AS filled_description,
           count(*) FILTER (reason IS NULL AND customer_id IS NULL) AS filled_customer_id,
           count(*) FILTER (reason IS NULL AND quantity IS NULL) AS filled_quantity,
           count(*) FILTER (reason IS NULL AND price IS NULL) AS filled_price
    FROM ({LINES_WITH_REJECTION_REASON})
) ON COLUMNS(*) INTO NAME step VALUE n_rows
"""

QUANTITY_OUTLIERS = f"""
SELECT invoice, stockcode, invoicedate, quantity,
       q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
       quantity NOT BETWEEN lower_fence AND upper_fence AS is_outlier
FROM (SELECT *, quantile_cont(quantity, [0.25, 0.75]) OVER () AS q FROM ({CLEAN_LINES}))
"""

SALES_ZSCORES = f"""
SELECT *, coalesce(zscore > 3, false) AS is_outlier
FROM (
    SELECT *, abs(sales - avg(sales) OVER s) / nullif(stddev_samp(sales) OVER s, 0) AS zscore
    FROM ({STORE_SALES})
    WINDOW s AS (PARTITION BY store, item_nbr)
)
"""

# Caps the `value` column at the IQR fences computed from the quartiles `q`.
IQR_CAP_EXPR = """
CASE WHEN value IS NOT NULL
     THEN least(greatest(value, q[1] - 1.5 * (q[2] - q[1])), q[2] + 1.5 * (q[2] - q[1])) END
"""

CAPPED_SALES = f"""
SELECT store, item_nbr, sale_date, sales, {IQR_CAP_EXPR} AS capped_sales,
       capped_sales IS DISTINCT FROM value AS was_capped
FROM (
    SELECT *, sales::DOUBLE AS value,
           quantile_cont(sales, [0.25, 0.75]) OVER (PARTITION BY store, item_nbr) AS q
    FROM ({STORE_SALES})
)
"""

CAPPED_PRICES = f"""
SELECT invoice, stockcode, invoicedate, price,
       CASE WHEN varies THEN least(greatest(price, centre - reach), centre + reach)
            ELSE price END AS capped_price,
       capped_price <> price AS was_capped
FROM (
    SELECT *, avg(price) OVER () AS centre, 1.5 * stddev_samp(price) OVER () AS reach,
           min(price) OVER () < max(price) OVER () AS varies
    FROM ({CLEAN_LINES})
)
"""

CAPPED_DAILY_DEMAND = f"""
SELECT invoicedate::DATE AS date, stockcode, sum(quantity)::BIGINT AS daily_demand,
       sum({IQR_CAP_EXPR}) AS capped_demand, count(*) FILTER ({IQR_CAP_EXPR} <> value) AS n_capped
FROM (
    SELECT *, quantity::DOUBLE AS value,
           quantile_cont(quantity, [0.25, 0.75]) OVER (PARTITION BY stockcode) AS q
    FROM ({CLEAN_LINES})
    WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL
)
GROUP BY 1, 2
"""
