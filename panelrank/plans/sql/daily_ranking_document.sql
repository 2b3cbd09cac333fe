WITH to_score AS MATERIALIZED (FROM $serving_features)
SELECT row_number() OVER (ORDER BY score DESC, ticker)::INTEGER AS rank_position, ticker, score, pe_ratio, market_cap
FROM $saved_ranker_scores JOIN to_score USING (ticker, trade_date)
WHERE model_name = 'champion'
QUALIFY rank_position <= 10
