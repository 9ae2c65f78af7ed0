SELECT symbol, timeframe,
       (rank() OVER (PARTITION BY symbol, timeframe ORDER BY net_profit / max_fall DESC, run_id))
           ::INTEGER AS place,
       run_id, strategy, n_trades, net_profit, max_fall, net_profit / max_fall AS recovery_factor
FROM (
    SELECT run_id, count(*) AS n_trades, sum(profit) AS net_profit, max(peak - level) AS max_fall
    FROM profit_curve GROUP BY run_id
) JOIN test_runs USING (run_id)
WHERE max_fall > 0
QUALIFY place <= 10
