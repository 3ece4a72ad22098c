"""DuckDB SQL that casts the incoming invoice line feed to its target types."""

from shelfcast.plans.inputs_sql import RAW_LINES

# Cast expressions for the three loosely typed columns of a feed batch.
TYPED_COLUMNS = r"""
CASE WHEN regexp_full_match(
              trim(invoicedate, ' '),
              '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d')
      AND NOT contains(invoicedate, '0000')
     THEN try_strptime(
              replace(trim(invoicedate, ' '), 'T', ' '),
              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%m/%d/%Y %H:%M'])
     END AS invoicedate,
if(isnan(price), NULL, price) AS price,
if(isnan(customer_id), NULL, customer_id)::HUGEINT::VARCHAR AS customer_id
"""

TYPED_FEED = f"""
SELECT * EXCLUDE (given), given IS NOT NULL AND invoicedate IS NULL AS bad_date
FROM (SELECT * REPLACE ({TYPED_COLUMNS}), line_feed.invoicedate AS given FROM line_feed)
"""

HISTORY_AND_FEED = (
    f"{RAW_LINES} UNION ALL BY NAME SELECT * EXCLUDE (bad_date) FROM ({TYPED_FEED})"
)
