WITH before AS (
    SELECT strategy, symbol, timeframe, period_end, order_no, shift, pl
    FROM tracker_ticks JOIN test_runs USING (run_id) WHERE job_kind = 'validation'
)
SELECT strategy, symbol, timeframe, period_end, origin, count(*) AS n_rows,
       count(DISTINCT order_no) AS n_orders, max(shift) AS max_shift, coalesce(sum(pl), 0) AS pl_sum
FROM (
    SELECT *, 'kept' AS origin
    FROM before ANTI JOIN tracker_log_ticks USING (strategy, symbol, timeframe, period_end)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS origin
    FROM tracker_log_ticks SEMI JOIN before USING (strategy, symbol, timeframe, period_end)
    UNION ALL BY NAME
    SELECT *, 'added' AS origin
    FROM tracker_log_ticks ANTI JOIN before USING (strategy, symbol, timeframe, period_end)
)
GROUP BY ALL
