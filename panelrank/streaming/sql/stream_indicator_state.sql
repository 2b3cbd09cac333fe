SELECT ticker, max(trade_date) AS trade_date, count(*) AS bar_count,
       list_reduce(list(a ORDER BY n) FILTER (a IS NOT NULL), lambda y, x: y + 2 * (x - y) / 21) AS ema_20,
       coalesce(sum(if(c < c1, -v, v)), 0) AS volume_obv
FROM $numbered_bars
GROUP BY ticker
