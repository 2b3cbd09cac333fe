WITH cells AS (
    FROM $feature_values WHERE is_key AND x IS NOT NULL
), ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY feature
), binned AS (
    SELECT feature, x, least(49, floor(50 * (x - lo) / (hi - lo))) AS bin_no FROM cells JOIN ranges USING (feature)
)
SELECT feature, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, count(x) AS value_count
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
