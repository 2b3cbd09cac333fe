SELECT * EXCLUDE (period) FROM $paper_trades
