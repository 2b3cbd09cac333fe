WITH series AS (
    SELECT ticker, trade_date, avg(a) OVER (w ROWS 4 PRECEDING) AS sma_5, avg(a) OVER (w ROWS 9 PRECEDING) AS sma_10,
           avg(a) OVER (w ROWS 19 PRECEDING) AS sma_20,
           if(a IS NULL, NULL, list(a) FILTER (a IS NOT NULL) OVER w) AS seen
    FROM $numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
)
SELECT * EXCLUDE (seen),
       list_reduce(seen, lambda y, x: y + 2 * (x - y) / 6) AS ema_5,
       list_reduce(seen, lambda y, x: y + 2 * (x - y) / 11) AS ema_10,
       list_reduce(seen, lambda y, x: y + 2 * (x - y) / 21) AS ema_20,
       if(sma_5 - sma_20 > 1e-9, 1, 0) AS sma_crossover
FROM series
