-- The distinct logged rows that have a score and a return, graded and with their date's number.
WITH judged AS (SELECT DISTINCT * FROM score_log WHERE isfinite(score) AND isfinite(return_7d))
SELECT 'logged' AS model_name, judged.*, len([cut FOR cut IN cuts IF return_7d > cut]) AS relevance,
       dense_rank() OVER (ORDER BY trade_date) - 1 AS query_id, dates
FROM judged,
     (SELECT count(DISTINCT trade_date) AS dates, quantile_cont(return_7d, [0.25, 0.5, 0.75]) AS cuts FROM judged)
