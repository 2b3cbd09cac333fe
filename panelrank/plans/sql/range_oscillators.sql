WITH positions AS (
    SELECT ticker, trade_date, if(n >= 14, nullif(max(h) OVER w14 - min(l) OVER w14, 0), NULL) AS extent,
           100 * (c - min(l) OVER w14) / extent AS momentum_stoch,
           if(n >= 34, avg((h + l) / 2) OVER w5 - avg((h + l) / 2) OVER w34, NULL) AS momentum_ao
    FROM $numbered_bars
    WINDOW w5 AS (PARTITION BY ticker ORDER BY n ROWS 4 PRECEDING),
           w14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING),
           w34 AS (PARTITION BY ticker ORDER BY n ROWS 33 PRECEDING)
)
SELECT ticker, trade_date, momentum_stoch,
       (momentum_stoch + lag(momentum_stoch) OVER w + lag(momentum_stoch, 2) OVER w) / 3 AS momentum_stoch_signal,
       momentum_stoch - 100 AS momentum_wr, momentum_ao
FROM positions
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
