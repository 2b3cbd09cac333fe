WITH moves AS (
    SELECT ticker, trade_date, n,
           list_reduce(list(greatest(c - c1, 0)) OVER w, lambda y, x: y + (x - y) / 14) AS u,
           list_reduce(list(greatest(c1 - c, 0)) OVER w, lambda y, x: y + (x - y) / 14) AS d
    FROM $numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
), positions AS (
    SELECT *, if(n >= 27 AND max(r) OVER w14 - min(r) OVER w14 >= 1e-6,
                 (r - min(r) OVER w14) / (max(r) OVER w14 - min(r) OVER w14), NULL) AS s
    FROM (SELECT *, CASE WHEN n < 14 THEN NULL WHEN d = 0 THEN 100 ELSE 100 * u / (u + d) END AS r FROM moves)
    WINDOW w14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
), smoothed AS (
    SELECT *, if(count(s) OVER w3 = 3, avg(s) OVER w3, NULL) AS k
    FROM positions
    WINDOW w3 AS (PARTITION BY ticker ORDER BY n ROWS 2 PRECEDING)
)
SELECT ticker, trade_date, r AS momentum_rsi, s AS momentum_stoch_rsi, k AS momentum_stoch_rsi_k,
       if(count(k) OVER recent = 3, avg(k) OVER recent, NULL) AS momentum_stoch_rsi_d
FROM smoothed
WINDOW recent AS (PARTITION BY ticker ORDER BY n ROWS 2 PRECEDING)
