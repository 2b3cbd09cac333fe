-- The rows of `lines`, which the including query defines, with `x` under Wilder's smoothing over `span`.
SELECT * EXCLUDE (seen) REPLACE (
    if(x IS NOT NULL AND len(seen) >= span,
       list_reduce([list_avg(seen[:span])] || seen[span + 1:], lambda y, z: y + (z - y) / span), NULL) AS x)
FROM (SELECT *, list(x) FILTER (x IS NOT NULL) OVER (PARTITION BY ticker, line ORDER BY trade_date) AS seen FROM lines)
