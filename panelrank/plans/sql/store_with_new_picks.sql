-- The store plus the top five of each new date of `to_score`, which the including query defines.
SELECT ticker, recommendation_date, model_score, rank_position, holding_period_days, false AS is_new
FROM stored_recommendations
UNION ALL
SELECT ticker, trade_date, score,
       row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker)::INTEGER AS place, 5, true
FROM $saved_ranker_scores
WHERE model_name = 'champion' AND trade_date NOT IN (SELECT recommendation_date FROM stored_recommendations)
QUALIFY place <= 5
