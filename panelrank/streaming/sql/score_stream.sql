WITH to_score AS (
    FROM $distinct_features
    SEMI JOIN (FROM feature_rows QUALIFY landed_at = min(landed_at) OVER (PARTITION BY trade_date))
        USING (ticker, trade_date)
)
FROM $store_with_new_picks
