WITH picks AS (
    FROM $scored_ranking_sets WHERE model_name = 'champion' AND query_id >= dates - 10
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker) <= 5
), days AS (
    SELECT fee_bps, trade_date, product(1 + ((1 - cost) * return_7d - cost) / 5) AS factor
    FROM picks, (SELECT unnest([10, 50, 100]) AS fee_bps, unnest([15e-4, 55e-4, 105e-4]) AS cost)
    GROUP BY ALL
), curve AS (
    SELECT *, capital / nullif(lag(capital) OVER (PARTITION BY fee_bps ORDER BY trade_date), 0) - 1 AS daily_return
    FROM (SELECT *, 10000 * product(factor) OVER (PARTITION BY fee_bps ORDER BY trade_date) AS capital FROM days)
)
SELECT fee_bps, trade_date, capital, 100 * (arg_max(capital, trade_date) OVER fee / 10000 - 1) AS total_return_pct,
       100 * avg(daily_return) OVER fee AS mean_daily_return_pct
FROM curve
WINDOW fee AS (PARTITION BY fee_bps)
