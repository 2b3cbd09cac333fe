WITH scored AS (FROM $scored_ranking_sets)
SELECT model_name, if(i = 6, 'test', 'fold_' || i) AS block_name, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(*)::INTEGER AS date_count,
       avg(ndcg) AS mean_ndcg, avg(top_precision) AS mean_precision
FROM $list_quality, range(1, 7) AS blocks(i)
WHERE query_id - if(i = 6, dates - dates // 6, i * (dates // 6)) BETWEEN 0 AND dates // 6 - 1
GROUP BY ALL
