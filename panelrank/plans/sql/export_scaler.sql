SELECT feature,
       list_position(['volume', 'market_cap', 'pe_ratio', 'eps', 'beta', 'sentiment', 'momentum_rsi', 'momentum_roc',
                      'trend_macd', 'trend_trix', 'trend_aroon_ind', 'volatility_atr', 'volatility_kcw',
                      'volatility_bbhi'], feature) - 1 AS input_order,
       count(*) AS row_count, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
FROM (SELECT * EXCLUDE (ticker, trade_date, query_id, split_name, group_size, relevance, return_7d)
      FROM $prepare_ranking_sets WHERE split_name = 'train') UNPIVOT (x FOR feature IN (COLUMNS(*)))
GROUP BY feature
