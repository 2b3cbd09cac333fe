WITH nodes AS (
    SELECT *, len(leaf_values) >> floor(log2(node + 0.5))::INTEGER AS span, node * span - len(leaf_values) AS skipped,
           [leaf_values[j] * leaf_counts[j] FOR j IN range(1, len(leaf_values) + 1)] AS masses
    FROM (SELECT *, generate_subscripts(split_features, 1) AS node FROM ranker_trees)
), splits AS (
    SELECT model_name, split_features[node] AS feature, split_gains[node] AS gain,
           list_sum(leaf_counts[skipped + 1 : skipped + span // 2])::DOUBLE AS a,
           list_sum(leaf_counts[skipped + span // 2 + 1 : skipped + span])::DOUBLE AS b,
           list_sum(masses[skipped + 1 : skipped + span // 2]) / a AS u,
           list_sum(masses[skipped + span // 2 + 1 : skipped + span]) / b AS v
    FROM nodes
), totals AS (
    SELECT model_name, feature, coalesce(sum(gain), 0) AS gain,
           sum(if(a > 0 AND b > 0, a * b * (u - v) * (u - v) / (a + b), 0)) AS change
    FROM (SELECT DISTINCT model_name, feature FROM ranker_trees, ranker_inputs)
    LEFT JOIN splits USING (model_name, feature)
    GROUP BY ALL
)
SELECT model_name, importance_kind, feature, importance,
       row_number() OVER (PARTITION BY model_name, importance_kind ORDER BY importance DESC, feature)::INTEGER
           AS importance_rank
FROM (SELECT model_name, feature, gain,
             coalesce(100 * change / nullif(sum(change) OVER (PARTITION BY model_name), 0), 0) AS prediction_change
      FROM totals) UNPIVOT (importance FOR importance_kind IN (gain, prediction_change))
QUALIFY importance_rank <= 20
