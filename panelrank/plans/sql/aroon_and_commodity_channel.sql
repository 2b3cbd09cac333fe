WITH windows AS (
    SELECT ticker, trade_date, n, tp,
           arg_max(n, (h, -n)) OVER w26 AS highest_at, arg_min(n, (l, n)) OVER w26 AS lowest_at,
           avg(tp) OVER w20 AS m, list(tp) OVER w20 AS prices
    FROM $numbered_bars
    WINDOW w26 AS (PARTITION BY ticker ORDER BY n ROWS 25 PRECEDING),
           w20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
)
SELECT ticker, trade_date,
       if(n >= 26, 100 - 4 * (n - highest_at), NULL)::DOUBLE AS trend_aroon_up,
       if(n >= 26, 100 - 4 * (n - lowest_at), NULL)::DOUBLE AS trend_aroon_down,
       trend_aroon_up - trend_aroon_down AS trend_aroon_ind,
       if(n >= 20 AND d >= 1e-9, (tp - m) / (0.015 * d), NULL) AS trend_cci
FROM (SELECT *, list_avg([abs(price - m) FOR price IN prices]) AS d FROM windows)
