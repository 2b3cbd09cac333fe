SELECT ticker, trade_date, market_level,
       if(count(a) OVER w = 30,
          covar_samp(a, market_level) OVER w / (var_samp(market_level) OVER w + 1e-6), NULL) AS beta
FROM (SELECT *, avg(a) OVER (PARTITION BY trade_date) AS market_level FROM $numbered_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS 29 PRECEDING)
