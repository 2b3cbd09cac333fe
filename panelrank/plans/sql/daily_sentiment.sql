SELECT * EXCLUDE (first_seen) FROM $stream_daily_sentiment
