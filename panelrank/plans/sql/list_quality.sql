-- NDCG@5 and precision@5 per model and date of `scored`, which the including query defines.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, trade_date ORDER BY score DESC, ticker) AS place,
           row_number() OVER (PARTITION BY model_name, trade_date ORDER BY relevance DESC) AS ideal_place,
           avg(relevance) OVER (PARTITION BY model_name, trade_date, score) AS gain
    FROM scored
)
SELECT model_name, trade_date, query_id, dates, count(*) AS item_count,
       if(count(*) > 1, coalesce(sum(gain / log2(place + 1)) FILTER (place <= 5)
           / nullif(sum(relevance / log2(ideal_place + 1)) FILTER (ideal_place <= 5), 0), 0), NULL) AS ndcg,
       avg((relevance >= 2)::INTEGER) FILTER (place <= 5) AS top_precision
FROM placed
GROUP BY ALL
