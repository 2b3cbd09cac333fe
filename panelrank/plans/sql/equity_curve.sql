WITH candidates AS (
    SELECT *, true AS eligible FROM $judged_scores, $cost_scenarios
    WHERE scenario = 'base' AND query_id >= dates - dates // 5
)
SELECT * EXCLUDE (scenario) FROM $portfolio_curves
