WITH cells AS (
    SELECT *, if(isfinite(x), {'n': n, 'x': x}, NULL) AS known
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n
          FROM (SELECT DISTINCT * EXCLUDE (return_7d, landed_at) FROM feature_rows))
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (ticker, trade_date, n))))
), neighbours AS (
    SELECT *, max(known) OVER (PARTITION BY ticker, feature ORDER BY n) AS p,
           min(known) OVER (PARTITION BY ticker, feature ORDER BY n DESC) AS q
    FROM cells
), filled AS (
    SELECT ticker, trade_date, feature,
           if(isinf(x), 0, coalesce(p.x + (q.x - p.x) * (n - p.n) / nullif(q.n - p.n, 0), p.x, q.x, 0)) AS x
    FROM neighbours
)
FROM filled PIVOT (max(x) FOR feature IN (
    'volume', 'market_cap', 'pe_ratio', 'eps', 'beta', 'sentiment', 'momentum_rsi', 'momentum_roc',
    'trend_macd', 'trend_trix', 'trend_aroon_ind', 'volatility_atr', 'volatility_kcw', 'volatility_bbhi'))
