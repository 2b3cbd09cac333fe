WITH taken AS (
    FROM $judged_scores WHERE query_id >= dates - dates // 5
), picks AS (
    FROM taken
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker) <= 5
        AND count(*) OVER (PARTITION BY trade_date) >= 5
)
SELECT scenario, trade_date, ticker,
       (SELECT min(trade_date) FROM taken WHERE taken.trade_date >= picks.trade_date + holding_days) AS exit_date,
       fee + 0.0005 AS entry_cost, fee * (1 - entry_cost) AS sell_fee,
       (1 - entry_cost) * (1 + return_7d - fee) AS proceeds, entry_cost + sell_fee >= 0.002 AS over_cost_limit
FROM picks, $cost_scenarios
