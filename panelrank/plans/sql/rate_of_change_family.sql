WITH rates AS (
    SELECT ticker, trade_date, n,
           100 * (c / nullif(c1, 0) - 1) AS others_dr,
           100 * ln(if(c * c1 > 0, c / c1, NULL)) AS others_dlr,
           100 * (c / nullif(first(c) OVER w, 0) - 1) AS others_cr,
           100 * (c / nullif(lag(c, 12) OVER w, 0) - 1) AS momentum_roc,
           100 * (c / nullif(lag(c, 10) OVER w, 0) - 1) AS r10,
           100 * (c / nullif(lag(c, 15) OVER w, 0) - 1) AS r15,
           100 * (c / nullif(lag(c, 20) OVER w, 0) - 1) AS r20,
           100 * (c / nullif(lag(c, 30) OVER w, 0) - 1) AS r30,
           if(n >= 20, lag(c, 11) OVER w - avg(c) OVER (w ROWS 19 PRECEDING), NULL) AS trend_dpo
    FROM $numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
), blended AS (
    SELECT *, if(count(r10 + r15 + r20) OVER w10 = 10 AND count(r30) OVER w15 = 15,
                 avg(r10 + 2 * r15 + 3 * r20) OVER w10 + 4 * avg(r30) OVER w15, NULL) AS trend_kst
    FROM rates
    WINDOW w10 AS (PARTITION BY ticker ORDER BY n ROWS 9 PRECEDING),
           w15 AS (PARTITION BY ticker ORDER BY n ROWS 14 PRECEDING)
)
SELECT ticker, trade_date, others_dr, others_dlr, others_cr, momentum_roc, trend_kst,
       if(count(trend_kst) OVER w9 = 9, avg(trend_kst) OVER w9, NULL) AS trend_kst_sig,
       trend_kst - trend_kst_sig AS trend_kst_diff, trend_dpo
FROM blended
WINDOW w9 AS (PARTITION BY ticker ORDER BY n ROWS 8 PRECEDING)
