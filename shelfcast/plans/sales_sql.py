"""DuckDB SQL for the descriptive statistics of demand."""

from shelfcast.plans.inputs_sql import CLEAN_LINES, DAILY_DEMAND

PREVIEW = f"SELECT * FROM ({DAILY_DEMAND}) ORDER BY stockcode, date LIMIT 10"

DAILY_TOTALS = f"""
SELECT *
FROM (
    SELECT date, sum(daily_demand)::BIGINT AS total_demand, sum(revenue) AS revenue,
           count(*) AS active_skus
    FROM ({DAILY_DEMAND})
    GROUP BY date
)
JOIN (SELECT invoicedate::DATE AS date, count(*) AS n_lines FROM ({CLEAN_LINES}) GROUP BY 1)
USING (date)
"""

MOVING_AVERAGES = f"""
SELECT date, total_demand,
       CASE WHEN count(*) OVER week = 7 THEN avg(total_demand) OVER week END AS rolling_7,
       CASE WHEN count(*) OVER month = 30 THEN avg(total_demand) OVER month END AS rolling_30,
       CASE WHEN count(*) OVER season = 90 THEN avg(total_demand) OVER season END AS rolling_90
FROM ({DAILY_TOTALS})
WINDOW week AS (ORDER BY date ROWS 6 PRECEDING),
       month AS (ORDER BY date ROWS 29 PRECEDING),
       season AS (ORDER BY date ROWS 89 PRECEDING)
"""

WEEKDAY_PROFILE = f"""
SELECT (isodow(date) - 1)::INT AS day_of_week, strftime(date, '%a') AS label,
       count(*) AS n_days, avg(total_demand) AS avg_demand
FROM ({DAILY_TOTALS})
GROUP BY ALL
"""

MONTH_PROFILE = f"""
SELECT month(date)::INT AS month, strftime(date, '%b') AS label,
       count(*) AS n_days, avg(total_demand) AS avg_demand
FROM ({DAILY_TOTALS})
GROUP BY ALL
"""

TOP_SKUS = f"""
SELECT (row_number() OVER (ORDER BY total_demand DESC, stockcode))::INT AS rank, *
FROM (SELECT stockcode, sum(daily_demand)::BIGINT AS total_demand FROM ({DAILY_DEMAND}) GROUP BY 1)
QUALIFY rank <= 20
"""

TOP_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY total_quantity DESC, country))::INT AS rank, *
FROM (SELECT country, sum(quantity)::BIGINT AS total_quantity FROM ({CLEAN_LINES}) GROUP BY 1)
WHERE country IS NOT NULL
QUALIFY rank <= 20
"""

TOP_CATEGORIES = """
SELECT (row_number() OVER (ORDER BY avg_sales DESC, category))::INT AS rank, *
FROM (
    SELECT category, count(*) AS n, avg(sales) AS avg_sales
    FROM (SELECT DISTINCT * FROM store_days)
    WHERE category IS NOT NULL AND sales IS NOT NULL
    GROUP BY category
)
QUALIFY rank <= 20
"""

TOP_SERIES = f"""
SELECT daily.*, rank, (row_number() OVER (PARTITION BY rank ORDER BY date) - 1)::INT AS position
FROM ({DAILY_DEMAND}) AS daily JOIN ({TOP_SKUS}) USING (stockcode)
WHERE rank <= 10
"""

BEST_SELLER_SERIES = (
    f"SELECT * EXCLUDE (rank, position) FROM ({TOP_SERIES}) WHERE rank = 1"
)

# A 50-bin histogram of `value` per `chart`. The enclosing query must define `charted`.
HISTOGRAM_BINS = """
SELECT chart, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(*) FILTER (least(floor(50 * (value - lo) / (hi - lo)), 49) = bin) AS n
FROM (
    SELECT chart,
           min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS lo,
           max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS hi,
           unnest(range(50)) AS bin
    FROM charted
    GROUP BY chart
)
JOIN charted USING (chart)
GROUP BY chart, bin, lo, hi
"""

CLIPPED_HISTOGRAMS = f"""
WITH charted AS (
    SELECT 'price' AS chart, least(price, quantile_cont(price, 0.95) OVER ()) AS value
    FROM ({CLEAN_LINES})
    UNION ALL
    SELECT 'total_demand', least(total_demand, quantile_cont(total_demand, 0.99) OVER ())
    FROM ({DAILY_TOTALS})
)
SELECT * RENAME (chart AS measure) FROM ({HISTOGRAM_BINS})
"""

BOX_PLOT_STATS = f"""
WITH measured AS (
    SELECT 'total_demand' AS measure, total_demand::DOUBLE AS raw FROM ({DAILY_TOTALS})
    UNION ALL SELECT 'daily_demand', daily_demand FROM ({DAILY_DEMAND})
), clipped AS (
    SELECT measure, quantile_cont(raw, 0.99) OVER (PARTITION BY measure) AS clip_limit,
           least(raw, clip_limit) AS value
    FROM measured
), boxed AS (
    SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY measure) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM clipped
)
SELECT measure, count(*) AS n, clip_limit, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(value) FILTER (value >= low) AS whisker_low,
       max(value) FILTER (value <= high) AS whisker_high,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM boxed
GROUP BY ALL
"""

# Pairwise correlations of all columns in `measures`, which the enclosing query must define.
PAIRWISE_CORRELATIONS = """
WITH cells AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS row_id, COLUMNS(*)::DOUBLE FROM measures
        UNION ALL BY NAME SELECT 0 AS row_id
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (row_id)
GROUP BY ALL
"""

DAILY_CORRELATIONS = f"""
WITH measures AS (SELECT * EXCLUDE (date, stockcode) FROM ({DAILY_DEMAND}))
SELECT * FROM ({PAIRWISE_CORRELATIONS})
"""

FLAG_EFFECTS = """
WITH days AS (SELECT DISTINCT * FROM store_days), flagged AS (
    SELECT 'promotion' AS factor, coalesce(is_promotion > 0, false) AS active, sales FROM days
    UNION ALL SELECT 'holiday', is_holiday = 1, sales FROM days WHERE is_holiday IN (0, 1)
)
SELECT factor, active, count(sales) AS n, coalesce(avg(sales), 0) AS avg_sales
FROM (VALUES ('promotion', true), ('promotion', false), ('holiday', true), ('holiday', false))
     AS sides (factor, active)
LEFT JOIN flagged USING (factor, active)
GROUP BY ALL
"""

DEMAND_PATTERNS = f"""
WITH daily AS ({DAILY_DEMAND}),
calendar AS (SELECT DISTINCT date FROM daily),
products AS (
    SELECT stockcode, min(date) AS first_date, max(date) FILTER (size > 0) AS last_demand,
           count(size) AS demand_days, var_pop(size) / avg(size) ^ 2 AS cv2
    FROM (SELECT *, CASE WHEN daily_demand > 0 THEN daily_demand END AS size FROM daily)
    GROUP BY stockcode
),
counted AS (
    SELECT *, (SELECT count(*) FROM calendar WHERE date >= first_date) AS n_days,
           (SELECT count(*) FROM calendar WHERE date > last_demand) AS later_days
    FROM products
)
SELECT stockcode, n_days, demand_days, n_days - demand_days AS zero_days,
       CASE WHEN demand_days > 0 THEN later_days END AS idle_days,
       n_days / nullif(demand_days, 0) AS mean_interval, cv2,
       CASE WHEN demand_days = 0 THEN 'none'
            WHEN round(mean_interval, 6) < 1.32 AND round(cv2, 6) < 0.49 THEN 'smooth'
            WHEN round(mean_interval, 6) < 1.32 THEN 'erratic'
            WHEN round(cv2, 6) < 0.49 THEN 'intermittent'
            ELSE 'lumpy' END AS pattern
FROM counted
"""
