SELECT ticker, trade_date, open_price, high_price, low_price, close_price,
       adj_close, volume, dividends, stock_splits, batch_id
FROM (FROM $clean_bars UNION ALL BY NAME FROM $stack_quote_batches)
WHERE open_price + high_price + low_price + close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY batch_id NULLS FIRST, slot) = 1
