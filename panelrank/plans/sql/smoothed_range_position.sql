-- The smoothed percentage position of `x` in its last ten values in `cycle`, which the including query defines.
WITH lines AS (
    SELECT ticker, trade_date, 'cycle' AS line, 3 AS span,
           if(count(x) OVER w = 10 AND max(x) OVER w - min(x) OVER w >= 1e-6,
              100 * (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w), NULL) AS x
    FROM cycle
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 9 PRECEDING)
)
FROM $exponential_average
