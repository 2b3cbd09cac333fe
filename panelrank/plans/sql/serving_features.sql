WITH last_year AS (
    FROM $clean_bars
    WHERE ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'serving')
    QUALIFY trade_date > max(trade_date) OVER () - INTERVAL 1 YEAR
), history AS (
    WITH price_bars AS (FROM last_year)
    FROM price_bars NATURAL JOIN $moving_averages NATURAL JOIN $rolling_beta NATURAL JOIN $relative_strength
    NATURAL JOIN $rate_of_change_family NATURAL JOIN $macd_family NATURAL JOIN $repeated_smoothing_indicators
    NATURAL JOIN $aroon_and_commodity_channel NATURAL JOIN $true_range_and_direction
    NATURAL JOIN $keltner_channel NATURAL JOIN $bollinger_bands
), last_known AS (
    SELECT ticker, arg_max(COLUMNS(* EXCLUDE (ticker)), trade_date) FROM history GROUP BY ticker
)
SELECT ticker, trade_date, adj_close, pe_ratio, coalesce(eps, 0) AS eps, coalesce(market_cap, 1e-6) AS market_cap,
       pe_ratio / nullif(coalesce(eps, 0) + 1e-6, 0) AS pe_to_eps, sma_20, ema_20, beta,
       coalesce(momentum_rsi, 50) AS momentum_rsi, coalesce(momentum_roc, 0) AS momentum_roc,
       coalesce(trend_macd, 0) AS trend_macd, coalesce(trend_trix, 0) AS trend_trix,
       coalesce(trend_aroon_ind, 0) AS trend_aroon_ind, coalesce(volatility_atr, 0) AS volatility_atr,
       coalesce(volatility_kcw, 0) AS volatility_kcw, coalesce(volatility_bbhi, 0) AS volatility_bbhi
FROM last_known JOIN $parse_fundamentals USING (ticker)
