WITH RECURSIVE reach AS (
    SELECT strategy, symbol, timeframe, idx AS origin, idx FROM sweep_summary WHERE profit_mean > 0
    UNION
    SELECT strategy, symbol, timeframe, origin, near_idx
    FROM reach JOIN grid_surroundings USING (strategy, symbol, timeframe, idx) WHERE near_mean > 0
)
SELECT strategy, symbol, timeframe, region_idx, count(*) AS n_sets, avg(profit_mean) AS region_mean,
       first(idx ORDER BY profit_mean DESC, idx) AS best_idx
FROM (SELECT strategy, symbol, timeframe, idx, min(origin) AS region_idx FROM reach GROUP BY ALL)
JOIN sweep_summary USING (strategy, symbol, timeframe, idx)
GROUP BY ALL
