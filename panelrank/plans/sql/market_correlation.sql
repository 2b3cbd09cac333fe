SELECT ticker, count(a) AS pair_count,
       if(min(a) < max(a) AND count(DISTINCT level) FILTER (a IS NOT NULL) > 1, corr(a, level), 0) AS correlation
FROM (SELECT *, avg(a) OVER (PARTITION BY trade_date) AS level FROM $numbered_bars)
GROUP BY ticker
