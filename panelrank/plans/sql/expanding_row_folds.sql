WITH numbered AS (
    SELECT ticker, trade_date, row_number() OVER (ORDER BY trade_date, ticker) - 1 AS row_no
    FROM $distinct_features WHERE return_7d IS NOT NULL
), folds AS (
    SELECT i::INTEGER AS test_fold, n - (6 - i) * (n // 6) AS train_rows, n // 6 AS size
    FROM (SELECT count(*) AS n, unnest(range(1, 6)) AS i FROM numbered)
)
SELECT ticker, trade_date, row_no, test_fold, train_rows
FROM numbered LEFT JOIN folds ON row_no >= train_rows AND row_no < train_rows + size
