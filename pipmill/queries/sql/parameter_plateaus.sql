SELECT strategy, symbol, timeframe, idx, param_values, profit_mean,
       (count(*) - 1)::INTEGER AS n_neighbours,
       avg(near_mean) AS plateau_mean, min(near_mean) AS plateau_min
FROM grid_surroundings GROUP BY ALL
