WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, min(l) OVER two_before AS recent_low, max(h) OVER two_before AS recent_high
    FROM $numbered_bars
    WINDOW two_before AS (PARTITION BY ticker ORDER BY n ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
), states AS (
    SELECT ticker, n, true AS rising, c AS s, h1 AS e, 2e-2 AS speed, false AS turned FROM bars WHERE n = 2
    UNION ALL
    SELECT ticker, n, rising <> flips,
           CASE WHEN flips THEN e WHEN rising THEN least(moved, recent_low) ELSE greatest(moved, recent_high) END,
           CASE WHEN flips THEN if(rising, l, h) WHEN extends THEN if(rising, h, l) ELSE e END,
           CASE WHEN flips THEN 2e-2 WHEN extends THEN least(speed + 2e-2, 2e-1) ELSE speed END,
           flips OR n = 3
    FROM (SELECT b.*, rising, e, speed, s + speed * (e - s) AS moved,
                 if(rising, l < moved, h > moved) AS flips, if(rising, h > e, l < e) AS extends
          FROM states JOIN bars b ON b.ticker = states.ticker AND b.n = states.n + 1)
)
SELECT ticker, trade_date, if(rising, s, NULL) AS trend_psar_up, if(rising, NULL, s) AS trend_psar_down,
       if(turned AND rising, 1, 0) AS trend_psar_up_indicator,
       if(turned AND NOT rising, 1, 0) AS trend_psar_down_indicator
FROM bars LEFT JOIN (FROM states WHERE n > 2) USING (ticker, n)
