WITH days AS (
    SELECT exit_date, count(*) AS trades, sum(net_return) AS earned,
           avg((net_return - 0.04 * period / 252) / sqrt(period)) AS excess
    FROM $paper_trades WHERE net_return IS NOT NULL GROUP BY exit_date
), months AS (
    SELECT date_trunc('month', exit_date)::DATE AS month_start, count(*)::INTEGER AS day_count,
           sum(trades)::BIGINT AS trade_count, sum(earned) / sum(trades) AS mean_net_return,
           if(count(DISTINCT excess) > 1, sqrt(252) * avg(excess) / stddev_samp(excess), NULL) AS sharpe_ratio,
           coalesce(sharpe_ratio < 5, false) AS below_floor
    FROM days GROUP BY month_start
)
SELECT *, below_floor AND (month_start - INTERVAL 1 MONTH)::DATE IN (SELECT month_start FROM months WHERE below_floor)
           AS must_retrain
FROM months
