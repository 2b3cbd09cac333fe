SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker)::INTEGER AS rank_position,
       ticker, score
FROM $score_history SEMI JOIN $average_volume_screen USING (ticker, trade_date)
WHERE model_name = 'champion'
QUALIFY rank_position <= 5
