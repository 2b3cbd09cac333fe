WITH lines AS (
    SELECT ticker, trade_date, unnest(['fast', 'slow']) AS line, unnest([23, 50]) AS span, c AS x FROM $numbered_bars
), cycle AS (
    SELECT ticker, trade_date, max(x) FILTER (line = 'fast') - max(x) FILTER (line = 'slow') AS x
    FROM $exponential_average GROUP BY ticker, trade_date
), once AS (
    FROM $smoothed_range_position
)
SELECT ticker, trade_date, x AS trend_stc FROM (WITH cycle AS (FROM once) FROM $smoothed_range_position)
