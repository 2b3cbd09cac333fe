WITH bars AS (FROM $numbered_bars)
SELECT r.ticker, recommendation_date, rank_position, sold.trade_date AS exit_date,
       sold.a / nullif(bought.a, 0) - 1 AS gross_return, (1 - 0.0015) * (1 + gross_return - 0.001) - 1 AS net_return,
       if(holding_period_days > 0, holding_period_days, 5) AS period
FROM stored_recommendations r
LEFT JOIN bars bought ON bought.ticker = r.ticker AND bought.trade_date = recommendation_date
LEFT JOIN bars sold
    ON sold.ticker = r.ticker AND sold.n = bought.n + if(holding_period_days > 0, holding_period_days, 5)
