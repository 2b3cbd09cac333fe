SELECT ticker, recommendation_date, model_score, rank_position, holding_period_days
FROM stored_recommendations
QUALIFY recommendation_date = max(recommendation_date) OVER ()
