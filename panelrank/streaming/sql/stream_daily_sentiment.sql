WITH distinct_articles AS (
    SELECT ticker, news_date, article_text, min(sentiment) AS sentiment, min(as_of_date) AS first_seen
    FROM $parse_news_articles
    JOIN $article_sentiment USING (response_id, article_no, ticker, news_date)
    JOIN news_responses USING (response_id, ticker)
    GROUP BY ALL
)
SELECT ticker, news_date, count(*) AS article_count, avg(sentiment) AS sentiment, min(first_seen) AS first_seen
FROM distinct_articles
GROUP BY ALL
