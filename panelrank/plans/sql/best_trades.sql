WITH picks AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ticker) AS place
    FROM $judged_scores WHERE query_id >= dates - 10 QUALIFY place <= 5
), gains AS (
    SELECT *, 10000 * coalesce(product(1 + (0.9985 * return_7d - 0.0015) / 5) OVER before, 1) * 0.9985 * return_7d / 5
               AS net_gain
    FROM picks
    WINDOW before AS (ORDER BY trade_date, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_number() OVER (ORDER BY net_gain DESC, trade_date, place)::INTEGER AS gain_rank,
       trade_date, ticker, return_7d, net_gain
FROM gains
QUALIFY gain_rank <= 5
