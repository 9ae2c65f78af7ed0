SELECT CASE grouping(r.strategy, r.symbol, r.timeframe)
           WHEN 1 THEN 'strategy_symbol' WHEN 3 THEN 'strategy' WHEN 4 THEN 'market'
           WHEN 5 THEN 'symbol' ELSE 'all'
       END AS group_level,
       coalesce(r.strategy, '*') AS strategy,
       coalesce(r.symbol, '*') AS symbol,
       coalesce(r.timeframe, '*') AS timeframe,
       count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (run_profit > 0) AS n_profitable_runs,
       count(*) AS n_trades,
       sum(profit) AS net_profit,
       avg((profit > 0)::INTEGER) FILTER (profit <> 0) AS win_rate,
       sum(greatest(profit, 0)) / nullif(abs(sum(least(profit, 0))), 0) AS profit_factor
FROM (SELECT *, sum(profit) OVER (PARTITION BY run_id) AS run_profit FROM closings)
JOIN test_runs r USING (run_id)
GROUP BY GROUPING SETS (
    (r.strategy, r.symbol), (r.strategy), (r.symbol, r.timeframe), (r.symbol), ()
)
HAVING count(*) > 0
