WITH channel AS (
    SELECT ticker, trade_date, n, c, avg(c) OVER w20 AS mean_close,
           if(n >= 20, max(h) OVER w20, NULL) AS top, if(n >= 20, min(l) OVER w20, NULL) AS bottom,
           if(n >= 14, 100 * (c / nullif(max(c) OVER w14, 0) - 1), NULL) AS fall
    FROM $numbered_bars
    WINDOW w20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING),
           w14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
)
SELECT ticker, trade_date, top AS volatility_dch, bottom AS volatility_dcl, (top + bottom) / 2 AS volatility_dcm,
       100 * (top - bottom) / nullif(mean_close, 0) AS volatility_dcw,
       (c - bottom) / nullif(top - bottom, 0) AS volatility_dcp,
       if(count(fall) OVER recent = 14, sqrt(avg(fall * fall) OVER recent), NULL) AS volatility_ui
FROM channel
WINDOW recent AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
