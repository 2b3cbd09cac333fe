WITH first_deliveries AS (
    SELECT DISTINCT ticker, trade_date,
           if(epoch(landed_at) >= epoch(TIMESTAMP '2025-08-01'), 'challenger', 'champion') AS model_name
    FROM feature_rows
    WHERE trade_date NOT IN (SELECT recommendation_date FROM stored_recommendations)
    QUALIFY landed_at = min(landed_at) OVER (PARTITION BY trade_date)
), to_score AS (
    FROM $distinct_features SEMI JOIN first_deliveries USING (ticker, trade_date)
)
SELECT ticker, recommendation_date, model_score, rank_position, holding_period_days, NULL::VARCHAR AS model_name
FROM stored_recommendations
UNION ALL
SELECT ticker, trade_date, score,
       row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker)::INTEGER AS place, 5, model_name
FROM $saved_ranker_scores JOIN first_deliveries USING (ticker, trade_date, model_name)
QUALIFY place <= 5
