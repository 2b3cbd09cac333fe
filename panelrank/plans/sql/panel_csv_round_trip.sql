SELECT * EXCLUDE (bar_id) FROM $clean_bars LEFT JOIN $parse_fundamentals USING (ticker)
