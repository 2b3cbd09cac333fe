SELECT month(trade_date)::INTEGER AS month_of_year, count(*) AS row_count, avg(return_7d) AS mean_return,
       mean_return - 1.96 * stddev_samp(return_7d) / sqrt(row_count) AS ci_low,
       mean_return + 1.96 * stddev_samp(return_7d) / sqrt(row_count) AS ci_high
FROM $distinct_features
WHERE return_7d IS NOT NULL
GROUP BY month_of_year
