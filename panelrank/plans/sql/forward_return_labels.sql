SELECT ticker, trade_date,
       lead(a, 5) OVER w / nullif(a, 0) - 1 AS return_5d,
       lead(a, 7) OVER w / nullif(a, 0) - 1 AS return_7d,
       lead(a, 10) OVER w / nullif(a, 0) - 1 AS return_10d
FROM $numbered_bars
WINDOW w AS (PARTITION BY ticker ORDER BY n)
