-- Each set paired with itself and with every set one grid step away, found by comparing all pairs.
WITH ranks AS (
    SELECT strategy, symbol, timeframe, idx, param_values, profit_mean, position,
           dense_rank() OVER (
               PARTITION BY strategy, symbol, timeframe, position
               ORDER BY param_values[position + 1]
           ) AS step
    FROM sweep_summary JOIN swept_parameters USING (strategy)
)
SELECT strategy, symbol, timeframe, a.idx, a.param_values, a.profit_mean,
       b.idx AS near_idx, b.profit_mean AS near_mean
FROM ranks a JOIN ranks b USING (strategy, symbol, timeframe, position)
GROUP BY ALL HAVING sum(abs(a.step - b.step)) <= 1
