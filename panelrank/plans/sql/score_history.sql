WITH to_score AS (FROM $distinct_features)
FROM $saved_ranker_scores
