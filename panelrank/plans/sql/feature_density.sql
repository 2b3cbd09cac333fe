WITH cells AS (
    FROM $feature_values WHERE is_key AND x IS NOT NULL
), grid AS (
    SELECT feature, b, point_no::INTEGER AS point_no, lo + point_no * (hi - lo) / 199 AS grid_value
    FROM (SELECT feature, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS b,
                 unnest(range(200)) AS point_no
          FROM cells GROUP BY feature HAVING lo < hi)
)
SELECT feature, point_no, grid_value, avg(exp(-pow((grid_value - x) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
FROM grid JOIN cells USING (feature)
GROUP BY ALL
