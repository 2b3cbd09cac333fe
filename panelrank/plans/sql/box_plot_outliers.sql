WITH judged AS (
    SELECT *, (q1 - 1.5 * (q3 - q1)) - x > 1e-12 OR x - (q3 + 1.5 * (q3 - q1)) > 1e-12 AS outlying
    FROM $feature_values JOIN $describe_features USING (feature)
    WHERE is_key OR feature = 'beta'
)
SELECT feature, q1, median_value, q3, min(x) FILTER (NOT outlying) AS lower_whisker,
       max(x) FILTER (NOT outlying) AS upper_whisker, count(*) FILTER (outlying) AS outlier_count
FROM judged
GROUP BY ALL
