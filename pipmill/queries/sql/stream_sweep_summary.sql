SELECT strategy, symbol, timeframe, idx, param_values, cnt, last_period_end,
       profit_sum, profit_min, profit_max, sr
FROM parameter_sets
