WITH periods AS (
    SELECT strategy, symbol, timeframe, period_end, period_no, avg(profit) AS field_mean
    FROM period_profits GROUP BY ALL
), chosen AS (
    SELECT strategy, symbol, timeframe, p.period_end, field_mean, param_values,
           sum(t.profit) AS train_profit
    FROM periods p JOIN period_profits t USING (strategy, symbol, timeframe)
    WHERE p.period_no - t.period_no BETWEEN 1 AND 6
    GROUP BY strategy, symbol, timeframe, p.period_end, field_mean, param_values
    QUALIFY row_number() OVER (
        PARTITION BY strategy, symbol, timeframe, p.period_end
        ORDER BY round(train_profit, 6) DESC, param_values
    ) = 1
)
SELECT strategy, symbol, timeframe, period_end, param_values, train_profit,
       profit AS test_profit, field_mean
FROM chosen LEFT JOIN period_profits USING (strategy, symbol, timeframe, period_end, param_values)
