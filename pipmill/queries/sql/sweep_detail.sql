WITH numbers AS (
    SELECT strategy, symbol, timeframe, period_end, pass_no,
           list(number_value ORDER BY position) AS param_values
    FROM pass_parameters
    JOIN (SELECT *, count(*) OVER (PARTITION BY strategy) AS n_swept FROM swept_parameters)
        USING (strategy, name)
    GROUP BY strategy, symbol, timeframe, period_end, pass_no
    HAVING count(number_value) = min(n_swept)
)
SELECT strategy, symbol, timeframe, period_end, test_period, param_values,
       profit, total_trades, profit_factor, expected_payoff, drawdown, drawdown_pct
FROM (SELECT DISTINCT * FROM sweep_passes)
JOIN numbers USING (strategy, symbol, timeframe, period_end, pass_no)
LEFT JOIN sweep_periods USING (strategy, period_end)
