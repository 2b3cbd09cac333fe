WITH labelled AS (
    FROM $distinct_features WHERE return_7d IS NOT NULL
), filled AS (
    SELECT ticker, trade_date, return_7d,
           coalesce(last_value(COLUMNS(* EXCLUDE (ticker, trade_date, return_7d)) IGNORE NULLS)
                    OVER (PARTITION BY ticker ORDER BY trade_date), 0)
    FROM labelled
), totals AS (
    SELECT count(DISTINCT trade_date) AS dates, quantile_cont(return_7d, [0.25, 0.5, 0.75]) AS cuts FROM labelled
)
SELECT ticker, trade_date, (dense_rank() OVER (ORDER BY trade_date) - 1)::INTEGER AS query_id,
       CASE WHEN query_id < floor(0.75 * dates) THEN 'train'
            WHEN query_id < floor(0.85 * dates) THEN 'validation' ELSE 'test' END AS split_name,
       count(*) OVER (PARTITION BY trade_date) AS group_size,
       len([cut FOR cut IN cuts IF return_7d > cut])::INTEGER AS relevance,
       filled.* EXCLUDE (ticker, trade_date)
FROM filled, totals
