WITH clamped AS (
    SELECT ticker, trade_date, feature,
           if(x IS NULL, NULL, least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS x
    FROM $feature_values JOIN $describe_features USING (feature)
)
FROM clamped PIVOT (max(x) FOR feature IN ('return_7d', 'momentum_rsi', 'trend_macd', 'volatility_atr', 'sentiment'))
