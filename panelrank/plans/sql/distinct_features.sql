-- The feature feed without repeats, and with null for every number that is not finite.
SELECT DISTINCT ticker, trade_date,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (ticker, trade_date, landed_at)))
            THEN COLUMNS(* EXCLUDE (ticker, trade_date, landed_at)) END
FROM feature_rows
