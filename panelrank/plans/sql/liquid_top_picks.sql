SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker)::INTEGER AS rank_position,
       ticker, score, volume, count(*) OVER (PARTITION BY trade_date) AS candidate_count
FROM (SELECT DISTINCT * FROM score_log WHERE isfinite(score)) JOIN $clean_bars USING (ticker, trade_date)
WHERE volume > 100000
QUALIFY rank_position <= 5 AND candidate_count >= 5
