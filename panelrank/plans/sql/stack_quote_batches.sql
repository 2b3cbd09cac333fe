WITH positions AS (
    SELECT *, unnest(range(1, len(tickers) + 1)) AS slot FROM (SELECT DISTINCT * FROM quote_batches)
), cells AS (
    SELECT batch_id, trade_date, slot::INTEGER AS slot, tickers[slot] AS ticker,
           open_price[slot] AS open_price, high_price[slot] AS high_price, low_price[slot] AS low_price,
           close_price[slot] AS close_price, adj_close[slot] AS adj_close, volume[slot] AS volume,
           dividends[slot] AS dividends, stock_splits[slot] AS stock_splits
    FROM positions
)
SELECT batch_id, trade_date, slot, ticker,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (batch_id, trade_date, slot, ticker)))
            THEN COLUMNS(* EXCLUDE (batch_id, trade_date, slot, ticker)) END
FROM cells
WHERE ticker IS NOT NULL
