SELECT if(grouping(ticker) = 0, 'ticker', 'date') AS group_kind, coalesce(ticker, trade_date::VARCHAR) AS group_key,
       count(*) AS landed_count, count(kept) AS bar_count
FROM price_bars LEFT JOIN (SELECT bar_id, true AS kept FROM $clean_bars) USING (bar_id)
GROUP BY GROUPING SETS ((ticker), (trade_date))
