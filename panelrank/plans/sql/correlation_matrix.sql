WITH cells AS (FROM $feature_values)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_count,
       if(min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x), corr(a.x, b.x), NULL)
           AS correlation
FROM cells a JOIN cells b USING (ticker, trade_date)
GROUP BY ALL
