WITH lines AS (
    SELECT ticker, trade_date, unnest(['atr', 'range', 'up', 'down']) AS line, unnest([10, 14, 14, 14]) AS span,
           unnest(if(n = 1, [tr], [tr, tr, if(u > greatest(d, 0), u, 0), if(d > greatest(u, 0), d, 0)])) AS x
    FROM (SELECT *, greatest(h - l, abs(h - c1), abs(l - c1)) AS tr, h - h1 AS u, l1 - l AS d FROM $numbered_bars)
), sides AS (
    SELECT ticker, trade_date, max(x) FILTER (line = 'atr') AS volatility_atr,
           100 * max(x) FILTER (line = 'up') / nullif(max(x) FILTER (line = 'range'), 0) AS p,
           100 * max(x) FILTER (line = 'down') / nullif(max(x) FILTER (line = 'range'), 0) AS m
    FROM $wilder_average GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, volatility_atr, p AS trend_adx_pos, m AS trend_adx_neg, x AS trend_adx
FROM (WITH lines AS (SELECT *, 'adx' AS line, 14 AS span, 100 * abs(p - m) / nullif(p + m, 0) AS x FROM sides)
      FROM $wilder_average)
