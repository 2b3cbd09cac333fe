WITH cells AS (
    FROM (SELECT * EXCLUDE (query_id, split_name, group_size, relevance) FROM $prepare_ranking_sets)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (ticker, trade_date))))
), scaled AS (
    SELECT ticker, trade_date, feature, coalesce((x - center) / spread, x) AS x
    FROM cells LEFT JOIN $export_scaler USING (feature)
)
FROM scaled PIVOT (max(x) FOR feature IN (
    'volume', 'market_cap', 'pe_ratio', 'eps', 'beta', 'sentiment', 'momentum_rsi', 'momentum_roc',
    'trend_macd', 'trend_trix', 'trend_aroon_ind', 'volatility_atr', 'volatility_kcw', 'volatility_bbhi', 'return_7d'))
