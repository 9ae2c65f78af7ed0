SELECT strategy, symbol, timeframe, idx, param_values, profit_mean, worst_drawdown
FROM parameter_sets s
WHERE NOT EXISTS (
    SELECT 1 FROM parameter_sets o
    WHERE o.strategy = s.strategy AND o.symbol = s.symbol AND o.timeframe = s.timeframe
      AND o.profit_mean >= s.profit_mean AND o.worst_drawdown <= s.worst_drawdown
      AND (o.profit_mean > s.profit_mean OR o.worst_drawdown < s.worst_drawdown)
)
