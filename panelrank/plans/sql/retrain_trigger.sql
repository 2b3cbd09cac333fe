WITH candidates AS (
    SELECT *, true AS eligible FROM $judged_scores, $cost_scenarios WHERE scenario = 'base'
), months AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, count(daily_return)::INTEGER AS return_count,
           if(count(DISTINCT daily_return) > 1,
              sqrt(252) * (avg(daily_return) - 0.04 / 252) / stddev_samp(daily_return), NULL) AS sharpe_ratio,
           coalesce(sharpe_ratio < 5, false) AS below_floor
    FROM $portfolio_curves GROUP BY month_start
)
SELECT *, below_floor AND (month_start - INTERVAL 1 MONTH)::DATE IN (SELECT month_start FROM months WHERE below_floor)
           AS must_retrain
FROM months
