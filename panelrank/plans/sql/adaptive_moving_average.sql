WITH speeds AS (
    SELECT *, coalesce(abs(c - lag(c, 10) OVER w10) / nullif(sum(abs(c - c1)) OVER w10, 0), 0) AS efficiency,
           pow(efficiency * (2 / 3 - 2 / 31) + 2 / 31, 2) AS speed
    FROM $numbered_bars
    WINDOW w10 AS (PARTITION BY ticker ORDER BY n ROWS 9 PRECEDING)
)
SELECT ticker, trade_date,
       list_reduce(list({'c': c, 'speed': speed}) FILTER (n > 10) OVER (PARTITION BY ticker ORDER BY n),
                   lambda y, x: {'c': y.c + x.speed * (x.c - y.c), 'speed': x.speed}).c AS momentum_kama
FROM speeds
