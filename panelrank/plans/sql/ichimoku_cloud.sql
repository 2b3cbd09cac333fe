WITH lines AS (
    SELECT ticker, trade_date,
           if(n >= 9, (max(h) OVER w9 + min(l) OVER w9) / 2, NULL) AS trend_ichimoku_conv,
           if(n >= 26, (max(h) OVER w26 + min(l) OVER w26) / 2, NULL) AS trend_ichimoku_base,
           (trend_ichimoku_conv + trend_ichimoku_base) / 2 AS trend_ichimoku_a,
           if(n >= 52, (max(h) OVER w52 + min(l) OVER w52) / 2, NULL) AS trend_ichimoku_b
    FROM $numbered_bars
    WINDOW w9 AS (PARTITION BY ticker ORDER BY n ROWS 8 PRECEDING),
           w26 AS (PARTITION BY ticker ORDER BY n ROWS 25 PRECEDING),
           w52 AS (PARTITION BY ticker ORDER BY n ROWS 51 PRECEDING)
)
SELECT *, lag(trend_ichimoku_a, 26) OVER w AS trend_visual_ichimoku_a,
       lag(trend_ichimoku_b, 26) OVER w AS trend_visual_ichimoku_b
FROM lines
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
