SELECT ticker, trade_date, bar_id, open_price, high_price, low_price, close_price,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close,
       if(isfinite(volume), volume, NULL) AS volume,
       if(isfinite(dividends), dividends, NULL) AS dividends,
       if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits
FROM price_bars
WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) = 1
