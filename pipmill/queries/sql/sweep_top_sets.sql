SELECT strategy, symbol, timeframe,
       (row_number() OVER (
           PARTITION BY strategy, symbol, timeframe ORDER BY round(sr, 9) DESC, param_values
       ))::INTEGER AS place,
       param_values, n_periods, profit_sum, sr
FROM parameter_sets
JOIN (
    SELECT strategy, symbol, timeframe, count(DISTINCT period_end) AS n_possible
    FROM sweep_detail GROUP BY ALL
) USING (strategy, symbol, timeframe)
WHERE sr IS NOT NULL AND 2 * n_periods >= n_possible
QUALIFY place <= 5
