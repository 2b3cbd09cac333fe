-- Day-by-day capital per scenario of `candidates`, which the including query defines.
WITH RECURSIVE days AS (
    SELECT scenario, fee, holding_days, trade_date, row_number() OVER (PARTITION BY scenario ORDER BY trade_date) AS i,
           list(return_7d ORDER BY score DESC, ticker) FILTER (eligible) AS ranked_returns
    FROM candidates GROUP BY scenario, fee, holding_days, trade_date
), states AS (
    SELECT DISTINCT scenario, 0::BIGINT AS i, NULL::DATE AS trade_date, false AS bought, 1e5 AS capital,
           NULL::DATE AS bought_on, NULL::DOUBLE AS held_return
    FROM days
    UNION ALL
    SELECT scenario, i, trade_date, buys, if(buys, worth * (1 - fee - 0.0005), worth),
           CASE WHEN buys THEN trade_date WHEN NOT sells THEN bought_on END,
           if(buys, list_avg(ranked_returns[1:5]), held_return)
    FROM (SELECT d.*, s.bought_on, s.held_return, coalesce(d.trade_date - s.bought_on >= holding_days, false) AS sells,
                 if(sells, s.capital * (1 + s.held_return - fee), s.capital) AS worth,
                 (sells OR s.bought_on IS NULL) AND worth > 0 AND coalesce(len(ranked_returns), 0) >= 5 AS buys
          FROM states s JOIN days d ON d.scenario = s.scenario AND d.i = s.i + 1)
)
SELECT scenario, trade_date, bought, capital, capital / nullif(lag(capital) OVER so_far, 0) - 1 AS daily_return,
       max(capital) OVER so_far AS peak, capital / peak - 1 AS drawdown
FROM states
WHERE i > 0
WINDOW so_far AS (PARTITION BY scenario ORDER BY i)
