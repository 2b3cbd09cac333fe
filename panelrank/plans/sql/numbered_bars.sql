-- Clean bars in short notation, with each bar's number in its series and the previous bar's values.
SELECT ticker, trade_date, row_number() OVER w AS n,
       high_price AS h, low_price AS l, close_price AS c, volume AS v, adj_close AS a,
       lag(high_price) OVER w AS h1, lag(low_price) OVER w AS l1,
       lag(close_price) OVER w AS c1, lag(volume) OVER w AS v1,
       (high_price + low_price + close_price) / 3 AS tp
FROM $clean_bars
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
