WITH bars AS (
    SELECT *, if(n >= 12, avg(c) OVER (w ROWS 11 PRECEDING), NULL) AS trend_sma_fast,
           if(n >= 26, avg(c) OVER (w ROWS 25 PRECEDING), NULL) AS trend_sma_slow
    FROM $numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
), averages AS (
    WITH lines AS (
        SELECT ticker, trade_date, unnest(range(4)) AS line, unnest([12, 26, 12, 26]) AS span, unnest([c, c, v, v]) AS x
        FROM bars)
    SELECT ticker, trade_date, list(x ORDER BY line) AS e FROM $exponential_average GROUP BY ALL
), oscillators AS (
    SELECT *, [e[1] - e[2], 100 * (e[1] - e[2]) / nullif(e[2], 0), 100 * (e[3] - e[4]) / nullif(e[4], 0)] AS o
    FROM averages
), signals AS (
    WITH lines AS (SELECT ticker, trade_date, unnest(range(3)) AS line, 9 AS span, unnest(o) AS x FROM oscillators)
    SELECT ticker, trade_date, list(x ORDER BY line) AS s FROM $exponential_average GROUP BY ALL
)
SELECT ticker, trade_date, trend_sma_fast, trend_sma_slow, e[1] AS trend_ema_fast, e[2] AS trend_ema_slow,
       o[1] AS trend_macd, s[1] AS trend_macd_signal, o[1] - s[1] AS trend_macd_diff,
       o[2] AS momentum_ppo, s[2] AS momentum_ppo_signal, o[2] - s[2] AS momentum_ppo_hist,
       o[3] AS momentum_pvo, s[3] AS momentum_pvo_signal, o[3] - s[3] AS momentum_pvo_hist
FROM bars JOIN oscillators USING (ticker, trade_date) JOIN signals USING (ticker, trade_date)
