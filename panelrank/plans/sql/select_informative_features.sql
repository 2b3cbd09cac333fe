WITH cells AS (
    SELECT ticker, trade_date, feature, coalesce(x, 0) AS x
    FROM $feature_values SEMI JOIN (FROM feature_rows WHERE isfinite(return_7d)) USING (ticker, trade_date)
), cuts AS (
    SELECT feature, [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM cells GROUP BY feature)
), binned AS (
    SELECT ticker, trade_date, feature, len([cut FOR cut IN cuts IF x > cut]) AS bin
    FROM cells JOIN cuts USING (feature)
), joint AS (
    SELECT f.feature, f.bin, y.bin AS label_bin, count(*) / sum(count(*)) OVER (PARTITION BY f.feature) AS p
    FROM binned f JOIN binned y USING (ticker, trade_date)
    WHERE f.feature <> 'return_7d' AND y.feature = 'return_7d'
    GROUP BY f.feature, f.bin, y.bin
), terms AS (
    SELECT feature,
           p * ln(p / sum(p) OVER (PARTITION BY feature, bin) / sum(p) OVER (PARTITION BY feature, label_bin)) AS term
    FROM joint
)
SELECT feature, sum(term) AS mutual_information,
       row_number() OVER (ORDER BY round(sum(term), 13) DESC, feature)::INTEGER AS feature_rank
FROM terms
GROUP BY feature
QUALIFY feature_rank <= 50
