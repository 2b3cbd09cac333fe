WITH models AS (
    SELECT model_name, avg(mean_ndcg) FILTER (block_name <> 'test') AS validation_ndcg,
           avg(mean_precision) FILTER (block_name <> 'test') AS validation_precision,
           max(mean_ndcg) FILTER (block_name = 'test') AS test_ndcg,
           max(mean_precision) FILTER (block_name = 'test') AS test_precision
    FROM $walk_forward_saved_rankers GROUP BY model_name
), winners AS (
    SELECT model_name FROM models a
    WHERE NOT EXISTS (FROM models b WHERE b.model_name <> a.model_name
                      AND (a.validation_ndcg > b.validation_ndcg AND a.test_ndcg > b.test_ndcg) IS NOT TRUE)
)
SELECT *, CASE WHEN model_name IN (FROM winners) THEN 'winner' WHEN EXISTS (FROM winners) THEN 'loser' ELSE 'close' END
           AS verdict
FROM models
