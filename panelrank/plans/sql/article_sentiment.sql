WITH articles AS (
    SELECT *, regexp_extract_all(lower(article_text), '[\p{L}\p{Nd}'']+') AS tokens FROM $parse_news_articles
), tokens AS (
    SELECT response_id, article_no, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS position FROM articles
), hits AS (
    SELECT response_id, article_no,
           (strength + sign(strength) * coalesce(sum(strength) FILTER (term_kind = 'booster') OVER context, 0))
               * coalesce(product(strength) FILTER (term_kind = 'negator') OVER context, 1) AS valence
    FROM tokens LEFT JOIN sentiment_lexicon USING (term)
    WINDOW context AS (PARTITION BY response_id, article_no ORDER BY position ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY term_kind = 'valence'
)
SELECT response_id, article_no, ticker, news_date, count(valence)::INTEGER AS hit_count,
       coalesce(sum(valence) / sqrt(sum(valence) * sum(valence) + 15), 0) AS sentiment
FROM articles LEFT JOIN hits USING (response_id, article_no)
GROUP BY ALL
