WITH placed AS (
    SELECT relevance, row_number() OVER (ORDER BY score DESC) AS place,
           row_number() OVER (ORDER BY relevance DESC) AS ideal_place, avg(relevance) OVER (PARTITION BY score) AS gain
    FROM $judged_scores WHERE query_id >= floor(0.85 * dates)
)
SELECT count(*) AS item_count, coalesce(sum(gain / log2(place + 1)), 0) AS dcg,
       coalesce(sum(relevance / log2(ideal_place + 1)), 0) AS ideal_dcg,
       if(item_count > 1, coalesce(dcg / nullif(ideal_dcg, 0), 0), NULL) AS ndcg
FROM placed
