WITH imputed AS (
    SELECT * REPLACE (
        if(eps <> 0, eps, avg(eps) OVER (PARTITION BY ticker)) AS eps,
        if(market_cap <> 0, market_cap, avg(market_cap) OVER (PARTITION BY ticker)) AS market_cap)
    FROM $distinct_features
)
SELECT ticker, trade_date, eps, market_cap, pe_ratio / nullif(eps, 0) AS pe_to_eps,
       volume / nullif(market_cap, 0) AS volume_to_market_cap,
       momentum_rsi / nullif(if(trend_macd = 0, 1e-6, trend_macd) + 1e-6, 0) AS rsi_macd_ratio
FROM imputed
