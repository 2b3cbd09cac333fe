-- The rows of `lines`, which the including query defines, with `x` replaced by its average over `span`.
SELECT * REPLACE (
    if(x IS NOT NULL AND count(x) OVER w >= span,
       list_reduce(list(x) FILTER (x IS NOT NULL) OVER w, lambda y, z: y + 2 * (z - y) / (span + 1)), NULL) AS x)
FROM lines
WINDOW w AS (PARTITION BY ticker, line ORDER BY trade_date)
