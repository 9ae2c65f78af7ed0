SELECT *
FROM (
    SELECT strategy, symbol, timeframe,
           sum(total_trades)::BIGINT AS total_trades, sum(net_profit) AS net_profit
    FROM performance_totals JOIN test_runs USING (run_id) GROUP BY ALL
)
FULL JOIN (
    SELECT strategy, symbol, timeframe, count(*) AS n_sets,
           avg((profit_sum > 0)::INTEGER) AS profitable_share, max(sr) AS best_sr
    FROM sweep_summary GROUP BY ALL
) USING (strategy, symbol, timeframe)
FULL JOIN (
    SELECT strategy, symbol, timeframe, count(*) AS n_entries,
           abs(avg(mfe) / nullif(avg(mae), 0)) AS edge_ratio
    FROM order_excursions JOIN test_runs USING (run_id)
    WHERE shift = 10 AND mfe IS NOT NULL GROUP BY ALL
) USING (strategy, symbol, timeframe)
