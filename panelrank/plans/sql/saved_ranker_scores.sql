-- Every saved ranker's score for the rows of `to_score`, which the including query defines.
WITH inputs AS (
    SELECT list(feature ORDER BY feature) AS names, list(center ORDER BY feature) AS centers,
           list(spread ORDER BY feature) AS spreads
    FROM ranker_inputs
), scaled AS MATERIALIZED (
    SELECT ticker, trade_date,
           [(coalesce(cells[names[i]], 0) - centers[i]) / spreads[i] FOR i IN range(1, len(names) + 1)] AS xs
    FROM (SELECT ticker, trade_date, map(list(feature), list(x)) AS cells
          FROM to_score UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (ticker, trade_date))))
          GROUP BY ticker, trade_date), inputs
), trees AS MATERIALIZED (
    SELECT model_name, tree_id, thresholds, leaf_values, range(bit_count(len(thresholds))) AS levels,
           [list_position(names, feature) FOR feature IN split_features] AS places
    FROM ranker_trees, inputs
), reached AS (
    SELECT model_name, ticker, trade_date, tree_id,
           leaf_values[list_reduce(levels,
                                   lambda node, level: 2 * node + (xs[places[node]] > thresholds[node])::BIGINT, 1)
                       - len(thresholds)] AS leaf_value
    FROM scaled, trees
)
SELECT model_name, ticker, trade_date, sum(leaf_value ORDER BY tree_id) AS score
FROM reached
GROUP BY ALL
