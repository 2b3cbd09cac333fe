SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker)::INTEGER AS rank_position,
       ticker, score
FROM (SELECT DISTINCT * FROM score_log WHERE isfinite(score))
QUALIFY rank_position <= 5
