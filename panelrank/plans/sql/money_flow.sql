WITH sums AS (
    SELECT ticker, trade_date, count(v) OVER w20 = 20 AS has_20, count(v) OVER w14 = 14 AS has_14,
           sum(if(h = l, 0, (2 * c - l - h) / (h - l)) * v) OVER w20 AS located, sum(v) OVER w20 AS volume_20,
           sum(tp * v) OVER w14 AS flow, sum(v) OVER w14 AS volume_14,
           sum(if(tp > (h1 + l1 + c1) / 3, tp * v, 0)) OVER w14 AS rising,
           sum(if(tp < (h1 + l1 + c1) / 3, tp * v, 0)) OVER w14 AS falling
    FROM $numbered_bars
    WINDOW w20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING),
           w14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
)
SELECT ticker, trade_date,
       if(has_20, located / nullif(volume_20, 0), NULL) AS volume_cmf,
       if(has_14, flow / nullif(volume_14, 0), NULL) AS volume_vwap,
       if(has_14, 100 * rising / nullif(rising + falling, 0), NULL) AS volume_mfi
FROM sums
