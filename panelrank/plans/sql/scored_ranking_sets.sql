-- The filled, graded rows with every saved ranker's score.
WITH sets AS (
    FROM $prepare_ranking_sets
), to_score AS (
    SELECT * EXCLUDE (query_id, split_name, group_size, relevance) FROM sets
)
SELECT model_name, ticker, trade_date, score, return_7d, relevance, query_id, max(query_id) OVER () + 1 AS dates
FROM $saved_ranker_scores JOIN sets USING (ticker, trade_date)
