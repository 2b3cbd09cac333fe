WITH lines AS (
    SELECT ticker, trade_date, 'force' AS line, 13 AS span, (c - c1) * v AS x,
           1e8 * ((h - h1) + (l - l1)) * (h - l) / nullif(2 * v, 0) AS volume_em
    FROM $numbered_bars
)
SELECT ticker, trade_date, x AS volume_fi, volume_em,
       if(count(volume_em) OVER w14 = 14, avg(volume_em) OVER w14, NULL) AS volume_sma_em
FROM $exponential_average
WINDOW w14 AS (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING)
