WITH bands AS (
    SELECT ticker, trade_date, c, if(n >= 20, avg(c) OVER w, NULL) AS m,
           if(min(c) OVER w = max(c) OVER w, 0, 2 * stddev_pop(c) OVER w) AS reach
    FROM $numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
)
SELECT ticker, trade_date, m AS volatility_bbm, m + reach AS volatility_bbh, m - reach AS volatility_bbl,
       100 * (volatility_bbh - volatility_bbl) / nullif(m, 0) AS volatility_bbw,
       (c - volatility_bbl) / nullif(volatility_bbh - volatility_bbl, 0) AS volatility_bbp,
       (c > volatility_bbh + 1e-9)::INTEGER AS volatility_bbhi,
       (c < volatility_bbl - 1e-9)::INTEGER AS volatility_bbli
FROM bands
