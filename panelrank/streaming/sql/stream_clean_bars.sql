SELECT *
FROM $clean_bars
JOIN (SELECT ticker, trade_date, count(*) AS delivery_count
      FROM price_bars
      WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
      GROUP BY ALL) USING (ticker, trade_date)
