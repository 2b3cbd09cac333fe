-- Return, Sharpe ratio and drawdown per scenario of `candidates`, which the including query defines.
SELECT scenario, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::INTEGER AS trading_days,
       100 * (arg_max(capital, trade_date) / 100000 - 1) AS total_return_pct,
       if(count(DISTINCT daily_return) > 1,
          sqrt(252) * (avg(daily_return) - 0.04 / 252) / stddev_samp(daily_return), NULL) AS sharpe_ratio,
       100 * min(drawdown) AS max_drawdown_pct
FROM $portfolio_curves
GROUP BY scenario
