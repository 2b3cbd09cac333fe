SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, ticker)::INTEGER AS rank_position,
       trade_date, ticker, score, return_7d
FROM $scored_ranking_sets
WHERE query_id = dates - 1
QUALIFY rank_position <= 10
