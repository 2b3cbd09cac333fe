WITH dated AS (
    SELECT ndcg, date_trunc('month', trade_date)::DATE AS month_start,
           dense_rank() OVER (ORDER BY month_start) <= 3 AS is_baseline
    FROM $daily_ranking_metrics WHERE ndcg IS NOT NULL
)
SELECT month_start, count(*)::INTEGER AS date_count, avg(ndcg) AS mean_ndcg, is_baseline, baseline_ndcg,
       avg(ndcg) - baseline_ndcg AS ndcg_change
FROM dated, (SELECT avg(ndcg) AS baseline_ndcg FROM dated WHERE is_baseline)
GROUP BY month_start, is_baseline, baseline_ndcg
