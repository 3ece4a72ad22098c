"""DuckDB SQL for the exact (non-approximate) data quality checks and profiles."""

from shelfcast.plans.inputs_sql import CLEAN_LINES, RAW_LINES

COLUMN_TYPES = {
    "invoice": "string",
    "stockcode": "string",
    "description": "string",
    "quantity": "bigint",
    "invoicedate": "timestamp_ntz",
    "price": "double",
    "customer_id": "string",
    "country": "string",
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{dtype}' AS dtype, count(DISTINCT {name}) AS nunique,
           count(*) - count({name}) AS null_count,
           100 * null_count / nullif(count(*), 0) AS missing_pct
    FROM ({RAW_LINES})
    """ for name, dtype in COLUMN_TYPES.items())

MISSING_VALUES = f"""
SELECT column_name, null_count AS missing_count, missing_pct
FROM ({COLUMN_PROFILE})
WHERE null_count > 0
"""

DUPLICATE_COUNTS = f"""
WITH lines AS ({RAW_LINES})
SELECT subset, (SELECT count(*) FROM lines) AS n_rows, n_groups,
       (SELECT count(*) FROM lines) - n_groups AS n_duplicates
FROM (
    SELECT 'all' AS subset, count(*) AS n_groups FROM (SELECT DISTINCT * FROM lines)
    UNION ALL
    SELECT 'invoice_sku', count(*) FROM (SELECT DISTINCT invoice, stockcode FROM lines)
    UNION ALL
    SELECT 'invoice_sku_amount', count(*)
    FROM (SELECT DISTINCT invoice, stockcode, quantity, price FROM lines)
)
"""

QUALITY_REPORT = f"""
WITH lines AS ({RAW_LINES}), gaps AS ({MISSING_VALUES})
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS value FROM lines
UNION ALL SELECT 'shape', 'columns', {len(COLUMN_TYPES)}
UNION ALL SELECT 'columns', * FROM unnest({list(COLUMN_TYPES)}) WITH ORDINALITY
UNION ALL SELECT 'missing_count', column_name, missing_count FROM gaps
UNION ALL SELECT 'missing_pct', column_name, missing_pct FROM gaps
UNION ALL SELECT 'duplicates', 'rows', n_duplicates FROM ({DUPLICATE_COUNTS}) WHERE subset = 'all'
UNION ALL SELECT 'quantity', 'mean', avg(quantity) FROM lines
UNION ALL SELECT 'quantity', 'median', median(quantity) FROM lines
UNION ALL SELECT 'quantity', 'std', stddev_samp(quantity) FROM lines
UNION ALL SELECT 'quantity', 'min', min(quantity) FROM lines
UNION ALL SELECT 'quantity', 'max', max(quantity) FROM lines
"""

VIOLATION_COUNTS = """
count(*) FILTER (quantity < 0) AS negative_quantity,
count(*) FILTER (quantity = 0) AS zero_quantity,
count(*) FILTER (price <= 0) AS invalid_price,
count(*) FILTER (starts_with(invoice, 'C')) AS cancelled_invoices
"""

RULE_VIOLATIONS = f"""
SELECT {VIOLATION_COUNTS},
       (epoch_us(max(invoicedate)) - epoch_us(min(invoicedate))) // 86400000000 AS date_range_days
FROM ({RAW_LINES})
"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(DISTINCT stockcode) AS n_skus,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT country) AS n_countries,
       count(DISTINCT invoicedate::DATE) AS n_days,
       min(invoicedate) AS first_time, max(invoicedate) AS last_time
FROM ({CLEAN_LINES})
"""
