WITH channel AS (
    SELECT ticker, trade_date, c, if(n >= 10, avg(tp) OVER w, NULL) AS middle,
           if(n >= 10, avg((4 * h - 2 * l + c) / 3) OVER w, NULL) AS top,
           if(n >= 10, avg((4 * l - 2 * h + c) / 3) OVER w, NULL) AS bottom
    FROM $numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS 9 PRECEDING)
)
SELECT ticker, trade_date, middle AS volatility_kcc, top AS volatility_kch, bottom AS volatility_kcl,
       100 * (top - bottom) / nullif(middle, 0) AS volatility_kcw,
       if(abs(top - bottom) < 1e-9, NULL, (c - bottom) / (top - bottom)) AS volatility_kcp,
       (c > top + 1e-9)::INTEGER AS volatility_kchi,
       (c < bottom - 1e-9)::INTEGER AS volatility_kcli
FROM channel
