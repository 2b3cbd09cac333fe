SELECT ticker, trade_date, avg(v) OVER w AS average_volume, (count(v) OVER w)::INTEGER AS volume_count
FROM $numbered_bars
WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
QUALIFY average_volume > 100000
