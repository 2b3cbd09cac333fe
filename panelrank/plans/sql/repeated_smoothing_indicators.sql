WITH once AS (
    WITH lines AS (
        SELECT ticker, trade_date, unnest(['close', 'range', 'net', 'total']) AS line,
               unnest([15, 9, 25, 25]) AS span, unnest([c, h - l, c - c1, abs(c - c1)]) AS x
        FROM $numbered_bars)
    FROM $exponential_average
), twice AS (
    WITH lines AS (SELECT * REPLACE (if(span = 25, 13, span) AS span), x AS x1 FROM once)
    FROM $exponential_average
), thrice AS (
    WITH lines AS (
        SELECT ticker, trade_date, 'close' AS line, 15 AS span, max(x) FILTER (twice.line = 'close') AS x,
               max(x1 / nullif(x, 0)) FILTER (twice.line = 'range') AS widening,
               100 * max(x) FILTER (twice.line = 'net') / nullif(max(x) FILTER (twice.line = 'total'), 0) AS strength
        FROM twice GROUP BY ticker, trade_date)
    FROM $exponential_average
)
SELECT ticker, trade_date, 100 * (x / nullif(lag(x) OVER w25, 0) - 1) AS trend_trix,
       if(count(widening) OVER w25 = 25, sum(widening) OVER w25, NULL) AS trend_mass_index, strength AS momentum_tsi
FROM thrice
WINDOW w25 AS (PARTITION BY ticker ORDER BY trade_date ROWS 24 PRECEDING)
