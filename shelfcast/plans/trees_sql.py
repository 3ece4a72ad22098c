"""DuckDB reference queries for the jobs that apply a trained tree model.

Training cannot be expressed in SQL, so these queries read the saved `tree_model` and
`model_matrix` tables. They also show how to score with the exported model outside Spark.
"""

NODES = """
SELECT tree, base, unnest(node) AS node, unnest(feature) AS feature, unnest(threshold) AS threshold,
       unnest(n) AS n, unnest(gain) AS gain, unnest(value) AS value
FROM tree_model
"""

FEATURE_VALUES = """
UNPIVOT (SELECT store, item_nbr, sale_date, split, sales,
                COLUMNS(* EXCLUDE (store, item_nbr, sale_date, split, sales))::DOUBLE
         FROM model_matrix)
ON COLUMNS(* EXCLUDE (store, item_nbr, sale_date, split, sales)) INTO NAME feature VALUE x
"""

# Every node on a holdout row's decision paths, with the split feature of its parent node.
VISITED_NODES = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({NODES}), cells AS MATERIALIZED ({FEATURE_VALUES}),
visits AS (
    SELECT store, item_nbr, sale_date, unnest((SELECT list(tree) FROM tree_model)) AS tree,
           1 AS node, NULL::VARCHAR AS sent_by
    FROM model_matrix WHERE split <> 'train'
    UNION ALL
    SELECT store, item_nbr, sale_date, tree, 2 * node + (x > threshold)::INT, feature
    FROM visits JOIN nodes USING (tree, node) JOIN cells USING (store, item_nbr, sale_date, feature)
)
FROM visits
"""

HELD_OUT_PREDICTIONS = f"""
SELECT store, item_nbr, sale_date, split, sales AS actual, min(base) + sum(value) AS prediction
FROM ({VISITED_NODES}) JOIN ({NODES}) USING (tree, node)
JOIN model_matrix USING (store, item_nbr, sale_date)
GROUP BY ALL
"""

TEST_PREDICTIONS = (
    f"SELECT * EXCLUDE (split) FROM ({HELD_OUT_PREDICTIONS}) WHERE split = 'test'"
)

GAIN_IMPORTANCE = f"""
WITH shares AS (
    SELECT feature, coalesce(sum(gain) / sum(sum(gain)) OVER (), 0) AS importance
    FROM (SELECT DISTINCT feature FROM ({FEATURE_VALUES})) LEFT JOIN ({NODES}) USING (feature)
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS rank,
       rank <= 20 AS in_top_20
FROM shares
"""

# One contribution per holdout row and feature used on any of its decision paths.
PATH_CONTRIBUTIONS = f"""
WITH ancestors AS (
    SELECT tree, node >> unnest(range(length(bin(node))))::INT AS node, n, value
    FROM ({NODES}) WHERE feature IS NULL
), means AS (SELECT tree, node, sum(n * value) / sum(n) AS mean FROM ancestors GROUP BY ALL),
moves AS (
    SELECT child.tree, child.node, child.mean - parent.mean AS change
    FROM means child JOIN means parent ON parent.tree = child.tree AND parent.node = child.node // 2
)
SELECT store, item_nbr, sale_date, sent_by AS feature, sum(change) AS contribution
FROM ({VISITED_NODES}) JOIN moves USING (tree, node)
GROUP BY ALL
"""

PREDICTION_INTERVALS = f"""
WITH scored AS MATERIALIZED (
    SELECT *, sqrt(1 + greatest(prediction, 0)) AS scale, (actual - prediction) / scale AS error,
           floor(log2(1 + greatest(prediction, 0))) AS level
    FROM ({HELD_OUT_PREDICTIONS})
), bands AS (
    SELECT level, quantile_cont(error, [0.1, 0.9]) AS own
    FROM scored WHERE split = 'validation'
    GROUP BY ROLLUP (level) HAVING count(*) >= 100 OR level IS NULL
), chosen AS (
    SELECT *, coalesce(own, (SELECT own FROM bands WHERE level IS NULL)) AS band
    FROM scored LEFT JOIN bands USING (level) WHERE split = 'test'
)
SELECT store, item_nbr, sale_date, actual, prediction,
       prediction + band[1] * scale AS prediction_lower,
       prediction + band[2] * scale AS prediction_upper,
       actual BETWEEN prediction_lower AND prediction_upper AS is_covered
FROM chosen
"""
