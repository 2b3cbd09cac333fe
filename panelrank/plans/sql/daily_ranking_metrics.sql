WITH scored AS (FROM $judged_scores)
SELECT trade_date, item_count, ndcg, top_precision FROM $list_quality
