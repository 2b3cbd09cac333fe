WITH terms AS (
    SELECT *, greatest(h - l, abs(h - c1), abs(l - c1)) AS tr, c - least(l, c1) AS pressure FROM $numbered_bars
)
SELECT ticker, trade_date,
       if(n >= 15, sum(abs(h - l1)) OVER w14 / nullif(sum(tr) OVER w14, 0), NULL) AS trend_vortex_ind_pos,
       if(n >= 15, sum(abs(l - h1)) OVER w14 / nullif(sum(tr) OVER w14, 0), NULL) AS trend_vortex_ind_neg,
       trend_vortex_ind_pos - trend_vortex_ind_neg AS trend_vortex_ind_diff,
       if(n >= 29, 100 * (4 * sum(pressure) OVER w7 / nullif(sum(tr) OVER w7, 0)
                          + 2 * sum(pressure) OVER w14 / nullif(sum(tr) OVER w14, 0)
                          + sum(pressure) OVER w28 / nullif(sum(tr) OVER w28, 0)) / 7, NULL) AS momentum_uo
FROM terms
WINDOW w7 AS (PARTITION BY ticker ORDER BY n ROWS 6 PRECEDING),
       w14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING),
       w28 AS (PARTITION BY ticker ORDER BY n ROWS 27 PRECEDING)
