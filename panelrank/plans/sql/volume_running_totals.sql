SELECT ticker, trade_date,
       coalesce(sum(v * (2 * c - l - h) / nullif(h - l, 0)) OVER w, 0) AS volume_adi,
       coalesce(sum(if(c < c1, -v, v)) OVER w, 0) AS volume_obv,
       coalesce(sum(v * (c / nullif(c1, 0) - 1)) OVER w, 0) AS volume_vpt,
       1000 * product(if(v < v1 AND c1 <> 0, c / c1, 1)) OVER w AS volume_nvi
FROM $numbered_bars
WINDOW w AS (PARTITION BY ticker ORDER BY n)
