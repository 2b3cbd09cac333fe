WITH candidates AS (
    SELECT *, scenario <> 'liquid' OR volume > 100000 AS eligible
    FROM $scored_ranking_sets LEFT JOIN $clean_bars USING (ticker, trade_date),
         (FROM $cost_scenarios UNION ALL SELECT 'liquid', 1e-3, 7)
    WHERE model_name = 'champion' AND query_id >= dates - dates // 5
)
SELECT scenario, total_return_pct, sharpe_ratio, max_drawdown_pct,
       printf('%.2f%%', total_return_pct) AS total_return_text,
       printf('%.2f', sharpe_ratio) AS sharpe_text, printf('%.2f%%', max_drawdown_pct) AS max_drawdown_text
FROM $portfolio_performance
