WITH points AS (
    SELECT beta AS x, return_7d AS y FROM $distinct_features WHERE beta + return_7d IS NOT NULL
), axes AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS x_low, if(min(x) = max(x), 1, max(x) - min(x)) AS x_length,
           min(y) - if(min(y) = max(y), 0.5, 0) AS y_low, if(min(y) = max(y), 1, max(y) - min(y)) AS y_length
    FROM points
), cells AS (
    SELECT *, least(49, floor(50 * (x - x_low) / x_length))::INTEGER AS x_bin,
           least(49, floor(50 * (y - y_low) / y_length))::INTEGER AS y_bin
    FROM points, axes
)
SELECT x_bin, y_bin, x_low + x_bin * x_length / 50 AS beta_from, y_low + y_bin * y_length / 50 AS return_7d_from,
       count(*) AS row_count
FROM cells
GROUP BY ALL
