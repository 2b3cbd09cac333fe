-- One row per cell of the features and the label, nulls included.
SELECT *, feature IN ('return_7d', 'momentum_rsi', 'trend_macd', 'volatility_atr', 'sentiment') AS is_key
FROM $distinct_features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (ticker, trade_date))))
