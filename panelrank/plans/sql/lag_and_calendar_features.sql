SELECT ticker, trade_date,
       lag(a, 1) OVER w AS adj_close_lag_1, lag(a, 3) OVER w AS adj_close_lag_3, lag(a, 5) OVER w AS adj_close_lag_5,
       lag(a, 1) OVER w / nullif(lag(a, 8) OVER w, 0) - 1 AS return_lag_1,
       lag(a, 3) OVER w / nullif(lag(a, 10) OVER w, 0) - 1 AS return_lag_3,
       lag(a, 5) OVER w / nullif(lag(a, 12) OVER w, 0) - 1 AS return_lag_5,
       (isodow(trade_date) - 1)::INTEGER AS day_of_week, month(trade_date)::INTEGER AS month_of_year,
       quarter(trade_date)::INTEGER AS quarter_of_year
FROM $numbered_bars
WINDOW w AS (PARTITION BY ticker ORDER BY n)
