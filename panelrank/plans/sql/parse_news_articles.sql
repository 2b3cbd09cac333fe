WITH lists AS (
    SELECT DISTINCT response_id, ticker, as_of_date,
           json_extract(if(json_valid(response_json), response_json, NULL), '$.articles[*]') AS articles
    FROM news_responses
), articles AS (
    SELECT response_id, ticker, as_of_date, unnest(articles) AS article, generate_subscripts(articles, 1) AS position
    FROM lists
), dated AS (
    SELECT *, split_part(article ->> 'publishedAt', 'T', 1) AS published,
           if(regexp_full_match(published, '\d{4}-\d\d-\d\d'), try_cast(published AS DATE), NULL) AS news_date
    FROM articles
)
SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY position)::INTEGER AS article_no,
       ticker, news_date,
       if(json_type(article, 'title') = 'VARCHAR', article ->> 'title', '') || ' '
           || if(json_type(article, 'description') = 'VARCHAR', article ->> 'description', '') AS article_text
FROM dated
WHERE news_date BETWEEN as_of_date - 30 AND as_of_date
QUALIFY article_no <= 20
