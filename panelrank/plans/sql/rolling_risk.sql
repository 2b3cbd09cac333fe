SELECT ticker, trade_date,
       stddev_samp(a) OVER w10 * (min(a) OVER w10 < max(a) OVER w10)::INTEGER AS rolling_std,
       a / nullif(lag(a, 7) OVER (PARTITION BY ticker ORDER BY n), 0) - 1 AS trailing_return,
       trailing_return / (rolling_std + 1e-6) AS return_to_risk
FROM $numbered_bars
WINDOW w10 AS (PARTITION BY ticker ORDER BY n ROWS 9 PRECEDING)
