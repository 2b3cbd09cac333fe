WITH cells AS (
    SELECT feature, x,
           if(dense_rank() OVER (ORDER BY trade_date)
                  <= (SELECT floor(0.75 * count(DISTINCT trade_date)) FROM feature_rows),
              NULL, date_trunc('month', trade_date)::DATE) AS month_start
    FROM $feature_values WHERE feature <> 'return_7d'
), cuts AS (
    SELECT feature, [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS sorted
          FROM cells WHERE month_start IS NULL AND x IS NOT NULL GROUP BY feature)
), shares AS (
    SELECT feature, month_start, bin, count(x) AS value_count,
           if(count(x) > 0, greatest(count(x) FILTER (value_bin = bin) / count(x), 0.0001), NULL) AS share
    FROM (SELECT *, len([cut FOR cut IN cuts IF x > cut]) AS value_bin FROM cells LEFT JOIN cuts USING (feature)),
         range(10) AS bins(bin)
    GROUP BY ALL
)
SELECT feature, c.month_start, c.value_count, sum((c.share - b.share) * ln(c.share / b.share)) AS stability_index
FROM shares c LEFT JOIN (FROM shares WHERE month_start IS NULL) b USING (feature, bin)
WHERE c.month_start IS NOT NULL
GROUP BY ALL
