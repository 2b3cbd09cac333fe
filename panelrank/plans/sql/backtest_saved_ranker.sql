WITH candidates AS (
    SELECT *, true AS eligible FROM $scored_ranking_sets, $cost_scenarios
    WHERE model_name = 'champion' AND scenario = 'base' AND query_id >= dates - dates // 5
)
SELECT 'champion' AS model_name, * EXCLUDE (scenario) FROM $portfolio_performance
