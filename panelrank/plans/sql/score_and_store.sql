WITH to_score AS (FROM $distinct_features QUALIFY trade_date = max(trade_date) OVER ())
FROM $store_with_new_picks
